"""Validate, count and index comment labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.sources import storage

# Sort key for selecting the latest verdict per request; a null timestamp sorts as the oldest.
VERDICT_ORDER = ("decided_at", "verdict_id")


def has_valid_label() -> Column:
    """Check whether ``label`` is 0 (normal) or 1 (toxic)."""
    return F.col("label").isin(0, 1)


def is_usable() -> Column:
    """Check whether a comment has non-null content and a valid label; other columns may be null."""
    return F.col("content").isNotNull() & has_valid_label()


def filter_usable(comments: DataFrame) -> DataFrame:
    """Return the comments that are usable for training or evaluation."""
    return comments.filter(is_usable())


def with_status(comments: DataFrame) -> DataFrame:
    """Add ``status``: ``ok`` for a usable comment, otherwise its first validation failure."""
    status = (
        F.when(F.col("content").isNull(), "missing_content")
        .when(F.col("label").isNull(), "missing_label")
        .when(~has_valid_label(), "bad_label")
        .otherwise("ok")
    )
    return comments.withColumn("status", status)


def sortable_verdict() -> Column:
    """Build a struct whose maximum per request is the latest verdict."""
    return F.struct(*VERDICT_ORDER, "label")


def filter_valid_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the verdicts with a valid label and a non-null ``request_id``."""
    return verdicts.filter(has_valid_label() & F.col("request_id").isNotNull())


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest valid ``verdict`` for each ``request_id``."""
    by_request = filter_valid_verdicts(verdicts).groupBy("request_id")
    return by_request.agg(F.max(sortable_verdict()).alias("verdict"))


def _count_by_label(comments: DataFrame) -> DataFrame:
    labelled = comments.filter(F.col("label").isNotNull())
    return labelled.groupBy("label").agg(F.count("*").alias("n_rows"))


def class_balance(comments: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``share`` and ``frequency_rank`` per non-null label, valid or not."""
    by_frequency = Window.orderBy(F.desc("n_rows"), "label")
    full_window = by_frequency.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _count_by_label(comments).withColumns(
        {
            "share": F.col("n_rows") / F.sum("n_rows").over(full_window),
            "frequency_rank": F.row_number().over(by_frequency),
        }
    )


def with_label_indexes(comments: DataFrame) -> DataFrame:
    """Return the labelled rows with class indexes for two of MLlib's ``StringIndexer`` orderings.

    ``indexed_label`` uses descending frequency, so it flips when the majority class changes;
    ``alphabetical_index`` uses the label's string value and is stable.
    """
    label_str = F.col("label").cast("string")
    indexes = _count_by_label(comments).select(
        "label",
        (F.row_number().over(Window.orderBy(F.desc("n_rows"), label_str)) - 1.0).alias(
            "indexed_label"
        ),
        (F.row_number().over(Window.orderBy(label_str)) - 1.0).alias(
            "alphabetical_index"
        ),
    )
    return comments.join(storage.materialize(indexes, "label-indexes"), "label")


def documents_as_comments(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Map documents to the comment schema; ``label`` is the ``toxic`` flag, or null if missing."""
    return documents.join(labels, "doc_id", "left").select(
        F.col("doc_id").alias("comment_id"),
        F.col("text").alias("content"),
        F.col("toxic").alias("label"),
    )
