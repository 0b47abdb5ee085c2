"""Helpers for Hadoop-compatible file systems, scratch tables and bounded collects."""

import operator
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from datetime import datetime
from functools import reduce
from typing import Any, NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonewatch.sources import bloom

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The partition column that separates valid rows from rejected ones, and its two values.
OUTCOME = "outcome"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"

# Broadcast threshold: 32 MB of ids, at about 64 bytes each in the join's hash table.
MAX_BROADCAST_IDS = 500_000

_ID_RANGES = 32
_HADOOP_PATH = "org.apache.hadoop.fs.Path"


class SizeLimitError(RuntimeError):
    """A table that must be small, such as a model or a word list, exceeds its limit."""


class TimeSpan(NamedTuple):
    """The minimum and maximum of a timestamp column, as timezone-aware datetimes."""

    first: datetime
    last: datetime


class StorageSize(NamedTuple):
    """The file count and total size of stored data."""

    n_files: int
    n_bytes: int


def join_path(base_dir: str, *names: str) -> str:
    """Join path segments with ``/``, regardless of the file system scheme."""
    return "/".join([str(base_dir).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_storage_size(spark: SparkSession, path: str) -> StorageSize:
    """Return the file count and total size in bytes of a file or directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return StorageSize(summary.getFileCount(), summary.getLength())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tonewatch-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path in the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    return join_path(_get_checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a scratch table.

    The table survives executor loss, and its known size lets Spark decide whether to broadcast it.
    """
    return write_table(rows, scratch_path(rows.sparkSession, purpose))


class OwnedFolders:
    """Tracks the directories created by the current run, so cleanup never deletes any others."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: set[str] = set()

    def claim(self, path: str) -> None:
        """Register a directory for cleanup before it is written, unless the path already exists."""
        if not exists(self._spark, path):
            self._paths.add(path)

    def remove(self, keep: Iterable[str] = ()) -> None:
        """Delete the registered directories, except those in ``keep``."""
        for path in self._paths.difference(keep):
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)
            self._paths.remove(path)


class ScratchSpace:
    """Context manager for intermediate tables that are deleted on exit.

    Tables are written to a new, dedicated directory, and only that directory is deleted. Results
    needed after the ``with`` block must be collected or written elsewhere before it exits.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._folder = scratch_path(spark, purpose)
        self._own = OwnedFolders(spark)

    def __enter__(self) -> Self:
        self._own.claim(self._folder)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._own.remove()

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table that is deleted when the ``with`` block exits."""
        return write_table(rows, join_path(self._folder, uuid.uuid4().hex))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_outcome(rows: DataFrame, is_accepted: Column) -> DataFrame:
    """Add the ``outcome`` column: ``accepted`` where the condition holds, else ``quarantine``."""
    return rows.withColumn(OUTCOME, F.when(is_accepted, ACCEPTED).otherwise(QUARANTINE))


def write_with_quarantine(rows: DataFrame, is_accepted: Column, path: str) -> DataFrame:
    """Write good rows to ``path/outcome=accepted`` and the rest to ``path/outcome=quarantine``.

    Each folder is a table of its own. Both come from one pass and one commit, so together they
    hold every row exactly once, and a rerun replaces both. Returns a scan of the two.
    """
    return write_table(with_outcome(rows, is_accepted), path, OUTCOME)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, ignoring keys that are not in ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_local_dataframe(spark, [], schema)


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame to the driver, failing if it has more than ``max_rows`` rows."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise SizeLimitError(f"more than {max_rows:,} {description}")
    return table


def prune_by_id_ranges(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter ``rows`` to those whose id may be in ``ids``, without shuffling them.

    ``ids`` is a materialized table containing only the id column. A few tight range predicates
    covering the ids are pushed down to the scan for file skipping. If the ids are small enough to
    broadcast, the result is exact; otherwise a Bloom filter is used and false positives may remain.
    """
    [id_col] = ids.columns
    n_ids, min_id, max_id = ids.agg(
        F.count(id_col), F.min(id_col), F.max(id_col)
    ).first()
    if not n_ids:
        return rows.limit(0)
    bucket_width = (max_id - min_id) // _ID_RANGES + 1
    buckets = ids.dropna().groupBy(
        F.call_function("div", F.col(id_col), F.lit(bucket_width))
    )
    ranges = buckets.agg(F.min(id_col), F.max(id_col)).collect()
    pruned = rows.where(
        reduce(operator.or_, (F.col(id_col).between(*row[1:]) for row in ranges))
    )
    if n_ids <= MAX_BROADCAST_IDS:
        return pruned.join(F.broadcast(ids), id_col, "semi")
    return bloom.apply_bloom_filter(pruned, ids)


def get_time_span(rows: DataFrame, column: str) -> TimeSpan | None:
    """Return the range of a timestamp column, or ``None`` if it has no non-null values."""
    bounds = rows.agg(F.min(column).alias("first"), F.max(column).alias("last"))
    span = TimeSpan(**bounds.toArrow().to_pylist()[0])
    return span if span.first else None
