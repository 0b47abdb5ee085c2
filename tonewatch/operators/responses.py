"""Build scoring responses. Nothing here shuffles, so batch and streaming jobs share the code."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions import decisions
from tonewatch.model.classifier import Classifier, with_score
from tonewatch.sources import requests as bodies
from tonewatch.sources import storage

RESPONSE_COLUMNS = [
    "request_id",
    "status",
    "normal_probability",
    "hate_probability",
    "label",
]


def is_scored() -> Column:
    """Check whether a response's ``status`` indicates that it was scored."""
    return F.col("status") == bodies.OK


def to_responses(scored: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert parsed, scored requests to responses; invalid ones keep ``reason`` and ``body``."""
    return scored.select(
        "request_id",
        F.when(is_scored(), bodies.OK).otherwise("invalid").alias("status"),
        *decisions.response_columns(F.col("score")),
        F.when(~is_scored(), F.col("status")).alias("reason"),
        "body",
        *passthrough_cols,
    )


def build_responses(requests: DataFrame, classifier: Classifier) -> DataFrame:
    """Build one response for each row of ``requests``.

    Deduplication is left to the caller: responses are much cheaper to shuffle than request bodies.
    """
    return to_responses(with_score(bodies.parse_bodies(requests), classifier))


def score_valid_requests(requests: DataFrame, classifier: Classifier) -> DataFrame:
    """Return valid requests with their ``content`` and unrounded ``score``, keeping duplicates."""
    return with_score(bodies.valid_requests(requests), classifier)


def with_predictions(
    rows: DataFrame, classifier: Classifier, text: str = "content"
) -> DataFrame:
    """Add both class probabilities and the service's ``label`` to any rows with a text column."""
    passthrough_cols = [name for name in rows.columns if name != "label"]
    scored = with_score(rows, classifier, text)
    return scored.select(*passthrough_cols, *decisions.response_columns(F.col("score")))


def comments_from_list(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a comments DataFrame from ``texts``, using each text's index as ``comment_id``."""
    rows = ({"comment_id": index, "content": text} for index, text in enumerate(texts))
    return storage.create_local_dataframe(
        spark, rows, "comment_id bigint, content string"
    )


def predict(comments: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each comment's predicted class, (normal, toxic) probabilities and display label."""
    score = F.col("score")
    prediction = decisions.predicted_class(score)
    return with_score(comments, classifier).select(
        "comment_id",
        F.col("content").alias("comment"),
        prediction.alias("predicted_label"),
        F.when(score.isNotNull(), F.array(1 - score, score)).alias("probability"),
        decisions.class_caption(prediction).alias("display_label"),
    )
