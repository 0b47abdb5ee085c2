"""Queries that ingest, validate, order and split the labelled data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.jobs import preparation
from tonewatch.operators import datasets, labels, splits
from tonewatch.plans import inputs
from tonewatch.sources import storage, tables


def _stored_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    comments = tables.read_table(spark, data_dir, "labelled_comments")
    return comments.select("comment_id", "content", "label")


def ingest_comment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV uploads and return typed records with status ``ok`` or a quarantine reason."""
    records = inputs.read_upload_records(spark, data_dir)
    ingested = preparation.ingest_records(
        records, storage.scratch_path(spark, "ingest")
    )
    return ingested.drop("added_at")


def build_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the test set and both training sets, returning their rows with CSV line numbers."""
    records = inputs.read_upload_records(spark, data_dir)
    return preparation.build_datasets(
        records, storage.scratch_path(spark, "datasets")
    ).members


def export_comments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the comments with a valid label to CSV and read them back."""
    comments = inputs.read_comments(spark, data_dir)
    return preparation.export_csv(comments, storage.scratch_path(spark, "export"))


def validate_labelled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every comment with status ``ok`` or the reason it is invalid for training."""
    comments = _stored_comments(spark, data_dir)
    return preparation.validate_comments(
        comments, storage.scratch_path(spark, "validate")
    )


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the raw dataset, most frequent label first."""
    return labels.class_balance(_stored_comments(spark, data_dir))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index labels by frequency and alphabetically, skipping rows with null content or label."""
    comments = _stored_comments(spark, data_dir).filter(F.col("content").isNotNull())
    indexed = labels.with_label_indexes(comments)
    return indexed.select("comment_id", "label", "indexed_label", "alphabetical_index")


def class_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's position within its class, for slicing a head, range or tail."""
    return datasets.with_class_position(_stored_comments(spark, data_dir)).select(
        "comment_id",
        "label",
        F.col("position").alias("class_position"),
        F.col("group_size").alias("class_size"),
    )


def class_slices(
    spark: SparkSession, data_dir: str, cuts: datasets.SplitBoundaries | None = None
) -> DataFrame:
    """Slice the labelled table into three datasets: the head, a range and the tail of each class.

    By default the test set ends at a tenth of the total row count, capped at 50,000, and
    ``train_1`` ends at four times that position.
    """
    comments = _stored_comments(spark, data_dir).filter(labels.has_valid_label())
    cuts = cuts or datasets.SplitBoundaries.for_size(comments.count())
    return datasets.assign_comments_to_datasets(comments, cuts).select(
        "dataset", "comment_id", "label", F.col("position").alias("class_position")
    )


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle both classes together deterministically and assign a contiguous row index."""
    return datasets.shuffle_by_digest(
        _stored_comments(spark, data_dir).filter(labels.has_valid_label())
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the usable comments 80/20, assigning each row at random."""
    split_comments = splits.split_randomly(
        labels.filter_usable(_stored_comments(spark, data_dir))
    )
    return split_comments.select("comment_id", "label", "side")


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 80/20 hash split used for training, which keeps duplicate texts in one split."""
    split_comments = splits.by_text(
        labels.filter_usable(_stored_comments(spark, data_dir))
    )
    return split_comments.select("comment_id", "label", "bucket", "side")
