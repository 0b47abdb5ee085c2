"""Streaming updates to labelled data: CSV uploads, IDF weights and moderator verdicts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.jobs.feedback import TrainingTable
from tonewatch.model.settings import NUM_FEATURES
from tonewatch.operators import features, labels
from tonewatch.sources import comment_csv, csv_lines, storage
from tonewatch.sources.batch_tables import BatchTable, UpsertTable
from tonewatch.streaming.runner import StreamRunConfig


def record_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table of parsed upload records; rejected ones have the outcome ``quarantine``."""
    schema = f"{comment_csv.RECORD_SCHEMA}, {storage.OUTCOME} string"
    return BatchTable(
        spark, storage.join_path(output_dir, "records"), schema, [storage.OUTCOME]
    )


def receipt_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table of total, normal, toxic and rejected record counts per upload."""
    schema = "file_id bigint, n_records bigint, n_normal bigint, n_toxic bigint, n_rejected bigint"
    return BatchTable(spark, storage.join_path(output_dir, "receipts"), schema)


def _write_records_and_receipts(
    records: DataFrame, files: DataFrame, output_dir: str, batch_id: int
) -> None:
    """Append records idempotently, then write a receipt per file counting the committed rows."""
    spark = records.sparkSession
    is_accepted = F.col("status") == "ok"
    counts = (
        record_table(spark, output_dir)
        .commit(storage.with_outcome(records, is_accepted), batch_id)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(is_accepted & (F.col("label") == 0)).alias("n_normal"),
            F.count_if(is_accepted & (F.col("label") == 1)).alias("n_toxic"),
            F.count_if(~is_accepted).alias("n_rejected"),
        )
    )
    receipts = files.select("file_id").join(counts, "file_id", "left").fillna(0)
    receipt_table(spark, output_dir).commit(receipts, batch_id)


def ingest_uploads(uploads: DataFrame, run: StreamRunConfig) -> StreamingQuery:
    """Ingest records from a ``comment_files`` stream and write a receipt for each upload."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        _write_records_and_receipts(
            comment_csv.parse_uploads(batch_df), batch_df, run.output, batch_id
        )

    return run.for_each_batch(uploads, ingest_batch)


def ingest_files(lines: DataFrame, run: StreamRunConfig) -> StreamingQuery:
    """Ingest ``read_csv_stream`` lines and write receipts; a file's id is the hash of its path."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.ScratchSpace(batch_df.sparkSession, "csv-lines") as scratch:
            distinct_files = batch_df.select(
                "file", F.xxhash64("file").alias("file_id")
            ).distinct()
            files = scratch.materialize(distinct_files)
            records = comment_csv.parse_records(
                csv_lines.assemble_records(batch_df, files, scratch)
            )
            _write_records_and_receipts(records, files, run.output, batch_id)

    return run.for_each_batch(lines, ingest_batch)


def _frequency_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    path = storage.join_path(output_dir, "slot_frequencies")
    return UpsertTable(spark, path, "slot int, doc_freq bigint", ["slot"])


def count_document_frequencies(
    comments: DataFrame,
    stop_words: Sequence[str],
    run: StreamRunConfig,
    num_features: int = NUM_FEATURES,
) -> StreamingQuery:
    """Maintain the document frequency of each feature slot and the count of usable comments.

    The state holds one counter per slot, so earlier comments are never reprocessed.
    """
    term_counts = features.with_term_counts(
        labels.filter_usable(comments), stop_words, num_features
    )
    table = _frequency_table(comments.sparkSession, run.output)
    return run.for_each_batch(features.slot_frequencies(term_counts), table.commit)


def read_idf_weights(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``doc_freq`` and ``idf`` for each feature slot in use.

    Values reflect the latest batch of ``count_document_frequencies``.
    """
    return features.with_idf(_frequency_table(spark, output_dir).read())


def merge_verdicts(
    verdicts: DataFrame, read_requests: Callable[[], DataFrame], run: StreamRunConfig
) -> StreamingQuery:
    """Merge a stream of verdicts into the training table in the output directory.

    ``read_requests`` is called for every batch to pick up newly stored requests.
    """
    table = TrainingTable(verdicts.sparkSession, run.output)
    return run.for_each_batch(
        verdicts,
        lambda batch_df, batch_id: table.apply(batch_df, read_requests(), batch_id),
    )
