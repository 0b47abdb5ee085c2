"""Binary classification metrics as column expressions over counts."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


class ClassMetrics(NamedTuple):
    """Support, precision, recall and F1 for one class, or the weighted average of both classes."""

    support: Column
    precision: Column
    recall: Column
    f1_score: Column

    def columns(self) -> list[Column]:
        """Return the four metrics, aliased to their field names."""
        return [value.alias(name) for name, value in self._asdict().items()]


def _class_metrics(tp: Column, fp: Column, fn: Column) -> ClassMetrics:
    return ClassMetrics(
        support=tp + fn,
        precision=safe_divide(tp, tp + fp),
        recall=safe_divide(tp, tp + fn),
        f1_score=safe_divide(2 * tp, 2 * tp + fp + fn),
    )


def metrics_by_scope() -> dict[str, ClassMetrics]:
    """Return metrics for the ``normal``, ``toxic`` and ``weighted`` (by support) scopes.

    Reads the columns ``true_positives``, ``false_positives``, ``false_negatives`` and
    ``true_negatives``.
    """
    false_positives = F.col("false_positives")
    false_negatives = F.col("false_negatives")
    normal = _class_metrics(F.col("true_negatives"), false_negatives, false_positives)
    toxic = _class_metrics(F.col("true_positives"), false_positives, false_negatives)
    total = normal.support + toxic.support
    weighted_means = (
        safe_divide(
            normal_metric * normal.support + toxic_metric * toxic.support, total
        )
        for normal_metric, toxic_metric in zip(normal[1:], toxic[1:], strict=True)
    )
    return {
        "normal": normal,
        "toxic": toxic,
        "weighted": ClassMetrics(total, *weighted_means),
    }


def round_for_logging(metric: Column) -> Column:
    """Round a metric to three decimal places using half-even rounding.

    Floating-point noise is removed first, so that an exact tie such as 13/16 rounds correctly.
    """
    return F.bround(F.bround(metric, 13), 3)


def gini_gain(
    normal: Column, toxic: Column, total_normal: Column, total_toxic: Column
) -> Column:
    """Compute the Gini impurity decrease from splitting ``normal + toxic`` rows off the total.

    This closed form avoids catastrophic cancellation, so it is never negative and is exactly 0
    when both sides have the same class distribution or one side is empty.
    """
    split_size = (normal + toxic).cast("double")
    total = (total_normal + total_toxic).cast("double")
    imbalance = (
        toxic.cast("double") * total_normal - normal.cast("double") * total_toxic
    )
    return safe_divide(
        2 * imbalance * imbalance, split_size * (total - split_size) * total * total
    )


def inverse_document_frequency(doc_freq: Column, n_documents: Column) -> Column:
    """Compute the smoothed IDF ``ln((n + 1) / (doc_freq + 1))``, matching MLlib's ``IDF``."""
    return F.log((n_documents + 1) / (doc_freq + 1))


def log_loss(margin: Column, target: Column) -> Column:
    """Compute cross-entropy of ``sigmoid(margin)`` against ``target``, stable for large margins."""
    return (
        F.greatest(margin, F.lit(0.0))
        + F.log1p(F.exp(-F.abs(margin)))
        - target * margin
    )
