"""Evaluate scores against true labels, for any number of runs or models at once.

The input is *scores*: rows with a ``label`` of 0 or 1, a toxic probability ``score``, and the
grouping columns ``by``. Rank-based metrics pre-aggregate by distinct score and sort within blocks,
so no group is processed by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.decisions import predicted_class
from tonewatch.functions.metrics import round_for_logging, metrics_by_scope
from tonewatch.operators import labels, ordering
from tonewatch.sources import run_log, storage

# The cells of a confusion matrix, as (true label, predicted class).
CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}

# The z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def is_valid_probability() -> Column:
    """Check whether ``score`` is in [0, 1]. Null and NaN do not pass."""
    return F.col("score").between(0, 1)


def clean_scores(past_scores: DataFrame) -> DataFrame:
    """Drop stored scores with an invalid label or probability, and deduplicate the rest."""
    return past_scores.filter(
        labels.has_valid_label() & is_valid_probability()
    ).distinct()


def _count_confusion_cells(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    prediction = predicted_class(F.col("score"))
    counts = (
        F.count_if((F.col("label") == label) & (prediction == predicted)).alias(name)
        for name, (label, predicted) in CONFUSION_CELLS.items()
    )
    return scores.groupBy(*by).agg(*counts)


def confusion_matrix(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count comments by ``label`` and ``prediction``: four rows per group, including zeros."""
    cells = (
        F.struct(
            F.lit(label).alias("label"),
            F.lit(predicted).alias("prediction"),
            F.col(name).alias("n_comments"),
        )
        for name, (label, predicted) in CONFUSION_CELLS.items()
    )
    return _count_confusion_cells(scores, by).select(*by, F.inline(F.array(*cells)))


def class_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute support, precision, recall and F1 per scope: ``normal``, ``toxic``, ``weighted``."""
    scopes = (
        F.struct(F.lit(scope).alias("scope"), *metrics.columns())
        for scope, metrics in metrics_by_scope().items()
    )
    return _count_confusion_cells(scores, by).select(*by, F.inline(F.array(*scopes)))


def _class_counts() -> list[Column]:
    return [F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("normal")]


def score_counts(
    scores: DataFrame, by: Sequence[str], scratch: storage.ScratchSpace | None = None
) -> DataFrame:
    """Materialize the ``toxic`` and ``normal`` row counts per group and distinct score.

    This is the only pass over ``scores``, so any upstream model inference runs once. Pass
    ``scratch`` if the table is only needed temporarily.
    """
    counts = scores.groupBy(*by, "score").agg(*_class_counts())
    return (
        scratch.materialize(counts)
        if scratch
        else storage.materialize(counts, "score-counts")
    )


def ranked_counts(
    scores: DataFrame, by: Sequence[str], scratch: storage.ScratchSpace | None = None
) -> DataFrame:
    """Return ``score_counts`` with group totals and running totals by descending score."""
    blocked_df = ordering.with_quantile_blocks(
        score_counts(scores, by, scratch), -F.col("score")
    )
    measures = {"toxic": F.col("toxic"), "normal": F.col("normal")}
    return ordering.with_running_totals(blocked_df, by, [F.desc("score")], measures)


def _auc() -> Column:
    """Aggregate ranked counts to the fraction of concordant (toxic, normal) pairs; ties are 0.5."""
    toxic_above = F.col("toxic_so_far") - F.col("toxic") / 2
    n_pairs = F.sum("toxic").cast("double") * F.sum("normal")
    return F.try_divide(F.sum(F.col("normal") * toxic_above), n_pairs)


def summarize_metrics(
    scores: DataFrame, by: Sequence[str], scratch: storage.ScratchSpace | None = None
) -> DataFrame:
    """Return row counts, ``CONFUSION_CELLS``, weighted metrics and exact ``auc`` per group."""

    def count_cell(label: int, predicted: int) -> Column:
        class_count = F.col("toxic" if label else "normal")
        return F.sum(
            F.when(predicted_class(F.col("score")) == predicted, class_count).otherwise(
                0
            )
        )

    grouped = ranked_counts(scores, by, scratch).groupBy(*by)
    totals = grouped.agg(
        F.sum("toxic").alias("n_toxic"),
        F.sum("normal").alias("n_normal"),
        *(count_cell(*CONFUSION_CELLS[name]).alias(name) for name in CONFUSION_CELLS),
        _auc().alias("auc"),
    )
    summary = totals.select("*", *metrics_by_scope()["weighted"].columns())
    return summary.withColumnRenamed("support", "n_comments")


def round_metrics_for_log(summary: DataFrame) -> DataFrame:
    """Round a summary's four metrics to the precision used in the run log."""
    return summary.withColumns(
        {name: round_for_logging(F.col(name)) for name in run_log.METRICS}
    )


def roc_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall points, with each score as an inclusive ``threshold``."""
    true_positives = F.col("toxic_so_far")
    false_positives = F.col("normal_so_far")
    return ranked_counts(scores, by).select(
        *by,
        F.col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, "toxic_total").alias("recall"),
        F.try_divide(false_positives, "normal_total").alias("false_positive_rate"),
        (true_positives / (true_positives + false_positives)).alias("precision"),
    )


def thresholds_for_precision(
    scores: DataFrame, by: Sequence[str], target_percents: Sequence[int]
) -> DataFrame:
    """Find the lowest ``threshold`` that meets each precision target, or null if none does."""
    n_flagged = F.col("true_positives") + F.col("false_positives")
    meets_target = 100 * F.col("true_positives") >= F.col("target_percent") * n_flagged
    # Lowering the threshold only flags more rows, so all aggregates pick the same curve point.
    return (
        roc_curve(scores, by)
        .withColumn("target_percent", F.explode(F.lit(list(target_percents))))
        .groupBy(*by, "target_percent")
        .agg(
            F.min(F.when(meets_target, F.col("threshold"))).alias("threshold"),
            F.max(F.when(meets_target, n_flagged).otherwise(0)).alias("n_flagged"),
            F.max_by("precision", F.when(meets_target, n_flagged)).alias("precision"),
            F.max(F.when(meets_target, F.col("recall"))).alias("recall"),
        )
    )


def auc_interval(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ``auc`` and its 95% confidence interval for groups with 2+ rows per class.

    The variance follows DeLong et al. (1988). It is derived from each row's placement value (its
    fraction of concordant pairs), so it needs no resampling or second pass.
    """
    toxic, normal = F.col("toxic"), F.col("normal")
    normal_placement = F.try_divide(F.col("toxic_so_far") - toxic / 2, "toxic_total")
    toxic_placement = 1 - F.try_divide(
        F.col("normal_so_far") - normal / 2, "normal_total"
    )

    def variance_of_mean(count: Column, placement: Column) -> Column:
        pop_var = (
            F.try_divide(F.sum(count * placement * placement), F.sum(count))
            - _auc() ** 2
        )
        return F.try_divide(F.greatest(pop_var, F.lit(0.0)), F.sum(count) - 1)

    variance = variance_of_mean(toxic, toxic_placement) + variance_of_mean(
        normal, normal_placement
    )
    return (
        ranked_counts(scores, by)
        .filter((F.col("toxic_total") >= 2) & (F.col("normal_total") >= 2))
        .groupBy(*by)
        .agg(_auc().alias("auc"), (_Z_95 * F.sqrt(variance)).alias("margin"))
        .select(
            *by,
            "auc",
            F.greatest(F.col("auc") - F.col("margin"), F.lit(0.0)).alias("auc_low"),
            F.least(F.col("auc") + F.col("margin"), F.lit(1.0)).alias("auc_high"),
        )
    )


def _quantile_sketch(
    scores: DataFrame, by: Sequence[str], fractions: list[float]
) -> DataFrame:
    return scores.groupBy(*by, "label").agg(
        F.count("*").alias("n_comments"),
        F.percentile_approx("score", fractions, accuracy=10_000).alias("quantiles"),
    )


def score_quantiles(
    scores: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Approximate each percentile per true class by an observed score, using a mergeable sketch."""
    sketch = _quantile_sketch(scores, by, [percent / 100 for percent in percents])
    score_by_percent = F.map_from_arrays(F.lit(list(percents)), "quantiles")
    exploded_df = sketch.select(
        "*", F.explode(score_by_percent).alias("percent", "score")
    )
    return exploded_df.select(*by, "label", "percent", "n_comments", "score")


def binned_auc(scores: DataFrame, by: Sequence[str], n_points: int = 1000) -> DataFrame:
    """Approximate ``auc`` from a curve downsampled to ``n_points``, without sorting the input.

    A single aggregation reduces each class to evenly spaced score quantiles. This bounds the error
    at about ``2 / n_points``, regardless of score skew or class imbalance.
    """
    n_quantiles = n_points // 2
    sketch = _quantile_sketch(
        scores, by, [(n + 0.5) / n_quantiles for n in range(n_quantiles)]
    )
    group_window = Window.partitionBy(*by)
    return (
        sketch.withColumn("n_comments", F.sum("n_comments").over(group_window))
        .withColumn("score", F.explode("quantiles"))
        .groupBy(*by, "n_comments", "score")
        .agg(*_class_counts())
        .withColumn(
            "toxic_so_far", F.sum("toxic").over(group_window.orderBy(F.desc("score")))
        )
        .groupBy(*by, "n_comments")
        .agg(_auc().alias("auc"))
    )
