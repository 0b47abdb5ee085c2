"""Shared streaming utilities: file sources, deduplication, run configuration and query startup."""

import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tonewatch.sources import csv_lines, storage, tables

# Caps the micro-batch size, so a backlog is processed incrementally without skipping any data.
MAX_BATCH_BYTES = 32 << 30

# Applied unless the session overrides them. Streams retain every request id, so state is stored on
# disk in RocksDB, and only the changelog is uploaded after each batch.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()


def _create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
    )


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` recursively, using the schema of ``table_name``."""
    return (
        _create_file_stream_reader(spark)
        .schema(tables.SCHEMAS[table_name])
        .parquet(input_dir)
    )


def read_csv_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the raw lines of CSV files from ``input_dir`` recursively."""
    return csv_lines.with_file_metadata(
        _create_file_stream_reader(spark)
        .options(**csv_lines.LINE_OPTIONS)
        .text(input_dir)
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per value of the id column ``key``, no matter how late duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a key to a single task. Deduplicating
    map-side first prevents skew from a client that retries indefinitely.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


@dataclass(frozen=True)
class StreamRunConfig:
    """Output directory, checkpoint directory and trigger interval of a streaming job.

    On restart, the two directories must be reused or reset together. With an ``interval`` such as
    ``"5 seconds"``, the job runs until stopped. Without one, it processes the available data and
    exits, and the next run resumes from the checkpoint.
    """

    output: str
    checkpoint: str
    interval: str | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession, interval: str | None = None) -> Self:
        """Create a config with new output and checkpoint paths in the shared scratch directory."""
        output, checkpoint = (
            storage.scratch_path(spark, name) for name in ("output", "progress")
        )
        return cls(output, checkpoint, interval)

    def to_files(
        self, df: DataFrame, table_name: str, *partition_by: str
    ) -> StreamingQuery:
        """Append ``df`` exactly once to a Parquet table in the output directory."""
        writer = df.writeStream.format("parquet").partitionBy(*partition_by)
        writer.option("path", storage.join_path(self.output, table_name))
        return self._start(df.sparkSession, writer)

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Pass each batch's new or updated rows to ``handler``, which must be idempotent."""
        writer = df.writeStream.outputMode("update").foreachBatch(handler)
        return self._start(df.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)
        with _QUERY_START_LOCK:
            unset_keys = [
                key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None
            ]
            try:
                for key in unset_keys:
                    spark.conf.set(key, STATE_DEFAULTS[key])
                return writer.start()
            finally:
                for key in unset_keys:
                    spark.conf.unset(key)
