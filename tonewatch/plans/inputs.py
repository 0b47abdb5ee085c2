"""Helpers for loading shared query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.model.settings import ModelSettings
from tonewatch.operators import evaluation, labels
from tonewatch.sources import comment_csv, storage, tables
from tonewatch.sources.model_store import ModelStore
from tonewatch.sources.run_log import RunLog


def read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all labelled comments, partitioned for text processing."""
    return tables.read_table(spark, data_dir, "labelled_comments", spread=True)


def read_usable_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comments that have non-null content and a valid label."""
    return labels.filter_usable(read_comments(spark, data_dir))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw scoring requests, including duplicates."""
    return tables.read_table(spark, data_dir, "predict_requests", spread=True)


def read_upload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV uploads and parse them into records."""
    uploads = tables.read_table(spark, data_dir, "comment_files", spread=True)
    return comment_csv.parse_uploads(uploads)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the partially labelled corpus of long documents into the comment schema."""
    return labels.documents_as_comments(
        tables.read_table(spark, data_dir, "documents", spread=True),
        tables.read_table(spark, data_dir, "labels"),
    )


def read_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the held-out scores of past runs, keeping only those valid for evaluation."""
    return evaluation.clean_scores(tables.read_table(spark, data_dir, "past_scores"))


def load_default_settings(spark: SparkSession, data_dir: str) -> ModelSettings:
    """Return the production model settings with the stop words from ``data_dir``."""
    return ModelSettings(tables.read_stop_words(spark, data_dir))


def new_model_store(spark: SparkSession) -> ModelStore:
    """Create an empty model store in a scratch directory."""
    return ModelStore(spark, storage.scratch_path(spark, "models"))


def new_run_log(spark: SparkSession) -> RunLog:
    """Create an empty run log in a scratch directory."""
    return RunLog(spark, storage.scratch_path(spark, "run-log"))
