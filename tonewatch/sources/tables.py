"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.sources import comment_csv, storage

SCHEMAS = {
    "labelled_comments": "comment_id bigint, content string, label int, added_at timestamp",
    "comment_files": "file_id bigint, file_name string, uploaded_at timestamp, csv_text string",
    "predict_requests": (
        "request_id bigint, user_id bigint, sent_at timestamp, received_at timestamp, body string"
    ),
    "moderator_verdicts": "verdict_id bigint, request_id bigint, label int, decided_at timestamp",
    "access_log": (
        "entry_id bigint, replica string, logged_at timestamp, http_method string, "
        "url_path string, status_code int, duration_s double"
    ),
    "past_scores": "run_id bigint, comment_id bigint, label int, score double",
    "training_runs": (
        "run_id bigint, experiment string, started_at timestamp, "
        "num_features int, num_trees int, max_depth int"
    ),
    "stop_words": "word string",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
    "conversations": "conv_id bigint, turn bigint, text string",
}

MAX_STOP_WORDS = 10_000

# Below this many bytes per core, a table with few files has too few row groups to use all cores.
_BYTES_PER_CORE = 32 << 20

# Below this input size, task startup overhead exceeds the processing time.
_MIN_BYTES_PER_TASK = 256 << 10


class MissingColumnsError(ValueError):
    """A stored table is missing required columns."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return storage.join_path(data_dir, f"{name}.parquet")


def repartition_small_scan(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small scan of ``path`` for parallelism; large scans are never shuffled."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    size = storage.get_storage_size(spark, path)
    n_partitions = min(n_cores, size.n_bytes // _MIN_BYTES_PER_TASK)
    if size.n_files < n_partitions and size.n_bytes < n_cores * _BYTES_PER_CORE:
        return df.repartition(n_partitions)
    return df


def read_parquet(
    spark: SparkSession, path: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``path`` with the declared schema of table ``name``.

    Set ``spread`` to repartition small inputs before costly per-row work, like parsing or scoring.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_small_scan(df, path) if spread else df


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read table ``name`` from ``data_dir``; see ``read_parquet`` for ``spread``."""
    return read_parquet(spark, table_path(data_dir, name), name, spread=spread)


def require_columns(spark: SparkSession, path: str, *names: str) -> None:
    """Fail if a Parquet table lacks any of these columns, which a declared schema reads as null."""
    stored_columns = {name.lower() for name in spark.read.parquet(path).columns}
    if missing := [name for name in names if name not in stored_columns]:
        raise MissingColumnsError(f"{path} has no column {', '.join(missing)}")


def read_labelled(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    needed: Sequence[str] = ("content", "label"),
) -> DataFrame:
    """Read labelled comments from CSV or Parquet; Parquet input must have the ``needed`` columns.

    A missing ``comment_id`` is derived from the row's file and position. For CSV records,
    ``added_at`` is the file's modification time.
    """
    if file_format == "csv":
        return comment_csv.as_comments(comment_csv.read_records(spark, path))
    require_columns(spark, path, *needed)
    surrogate_id = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    df = read_parquet(spark, path, "labelled_comments")
    return df.withColumn("comment_id", F.coalesce("comment_id", surrogate_id))


def read_stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Return the stop words stored in ``data_dir``, sorted."""
    df = read_table(spark, data_dir, "stop_words")
    table = storage.collect_bounded(df, MAX_STOP_WORDS, "stop words")
    return tuple(sorted(table["word"].to_pylist()))


def english_stop_words() -> tuple[str, ...]:
    """Return Spark's default English stop words, sorted. Requires an active session."""
    return tuple(sorted(StopWordsRemover.loadDefaultStopWords("english")))
