"""Streaming commands that watch a directory for new files and resume from a checkpoint."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from tonewatch.jobs import schedule
from tonewatch.jobs.feedback import TrainingTable
from tonewatch.model.settings import ModelSettings
from tonewatch.operators.blocking import StrikeRule
from tonewatch.sources import tables
from tonewatch.sources.model_store import ModelStore
from tonewatch.sources.run_log import RunLog
from tonewatch.streaming import labelled_data, monitoring, scoring, service, strikes
from tonewatch.streaming.runner import (
    StreamRunConfig,
    read_parquet_stream,
    read_csv_stream,
)

_DEFAULT_INTERVAL = "5 seconds"


def stream_score(
    spark: SparkSession, source: str, models: ModelStore, run: StreamRunConfig
) -> None:
    """Score each incoming request once, using the published model loaded at startup."""
    requests_df = read_parquet_stream(spark, source, "predict_requests")
    scoring.score_requests(requests_df, models, run).awaitTermination()


def stream_score_current(
    spark: SparkSession, source: str, models: ModelStore, run: StreamRunConfig
) -> None:
    """Score each incoming request once, loading newly published models without a restart."""
    requests_df = read_parquet_stream(spark, source, "predict_requests")
    scoring.score_with_current_model(requests_df, models, run).awaitTermination()


def stream_score_and_retrain(
    spark: SparkSession,
    source: str,
    data: str,
    models: ModelStore,
    runs: RunLog,
    run: StreamRunConfig,
    settings: ModelSettings,
    data_format: str = "parquet",
) -> None:
    """Score incoming requests, retraining the model every six hours, until stopped."""
    requests_df = read_parquet_stream(spark, source, "predict_requests")
    read_comments = partial(
        tables.read_labelled, spark, data, data_format, schedule.COLUMNS
    )
    trainer = schedule.table_trainer(read_comments, settings)
    run = replace(run, interval=run.interval or _DEFAULT_INTERVAL)
    service.score_and_retrain(requests_df, trainer, models, runs, run)


def stream_turns(
    spark: SparkSession, source: str, models: ModelStore, run: StreamRunConfig
) -> None:
    """Score incoming conversation turns."""
    turns_df = read_parquet_stream(spark, source, "conversations")
    scoring.score_turns(turns_df, models, run).awaitTermination()


def stream_hourly(
    spark: SparkSession, source: str, models: ModelStore, run: StreamRunConfig
) -> None:
    """Maintain hourly counts of toxic requests."""
    requests_df = read_parquet_stream(spark, source, "predict_requests")
    monitoring.count_by_hour(requests_df, models, run).awaitTermination()


def stream_strikes(
    spark: SparkSession,
    source: str,
    models: ModelStore,
    run: StreamRunConfig,
    min_toxic: int = StrikeRule.strikes,
    hours: float = StrikeRule.period / timedelta(hours=1),
) -> None:
    """Block users as soon as they reach the toxic comment threshold within a sliding window."""
    requests_df = read_parquet_stream(spark, source, "predict_requests")
    rule = StrikeRule(min_toxic, timedelta(hours=hours))
    strikes.flag_users(requests_df, models, run, rule).awaitTermination()


def stream_confusion(
    spark: SparkSession,
    requests: str,
    verdicts: str,
    models: ModelStore,
    run: StreamRunConfig,
) -> None:
    """Join the request and verdict streams to track the model's confusion matrix."""
    requests_df = read_parquet_stream(spark, requests, "predict_requests")
    verdicts_df = read_parquet_stream(spark, verdicts, "moderator_verdicts")
    monitoring.track_confusion(requests_df, verdicts_df, models, run).awaitTermination()


def stream_counters(spark: SparkSession, source: str, run: StreamRunConfig) -> None:
    """Maintain the service's call, error and duration counters from its access log."""
    monitoring.count_calls(
        read_parquet_stream(spark, source, "access_log"), run
    ).awaitTermination()


def stream_ingest_csv(spark: SparkSession, source: str, run: StreamRunConfig) -> None:
    """Ingest incoming CSV files and write an audit record for each."""
    labelled_data.ingest_files(read_csv_stream(spark, source), run).awaitTermination()


def stream_idf(spark: SparkSession, source: str, run: StreamRunConfig) -> None:
    """Update the document frequency of each hash slot as labelled comments arrive."""
    comments_df = read_parquet_stream(spark, source, "labelled_comments")
    labelled_data.count_document_frequencies(
        comments_df, tables.english_stop_words(), run
    ).awaitTermination()


def stream_verdicts(
    spark: SparkSession,
    verdicts: str,
    requests: str,
    run: StreamRunConfig,
    data: str | None = None,
) -> None:
    """Upsert incoming verdicts into a training table, optionally seeded with labelled comments."""
    if data:
        TrainingTable(spark, run.output).set_dataset(tables.read_labelled(spark, data))
    verdicts_df = read_parquet_stream(spark, verdicts, "moderator_verdicts")
    read_requests = partial(tables.read_parquet, spark, requests, "predict_requests")
    labelled_data.merge_verdicts(verdicts_df, read_requests, run).awaitTermination()
