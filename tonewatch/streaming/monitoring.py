"""Streaming aggregates for monitoring toxicity, errors and service load.

There is no watermark, because late rows must always be counted. Spark keeps every aggregate in its
state store, and each batch writes only the rows it updated.
"""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.clock import micros, period_start, utc_day
from tonewatch.functions.decisions import is_flagged
from tonewatch.operators import evaluation, labels, responses, service_metrics
from tonewatch.sources import storage
from tonewatch.sources.batch_tables import UpsertTable
from tonewatch.sources.model_store import ModelStore
from tonewatch.streaming.runner import StreamRunConfig, deduplicate_by_key

HOUR = timedelta(hours=1)


def hourly_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the output table of ``count_by_hour``."""
    schema = (
        "hour_start timestamp, n_requests bigint, n_toxic bigint, n_late bigint, "
        "mean_probability double"
    )
    path = storage.join_path(output_dir, "hourly_toxicity")
    day = F.unix_date(utc_day("hour_start"))
    return UpsertTable(spark, path, schema, ["hour_start"], part=day)


def count_by_hour(
    requests: DataFrame, models: ModelStore, run: StreamRunConfig
) -> StreamingQuery:
    """Count valid, flagged and late requests per hour of event time (``sent_at``).

    A request is late if it was received more than an hour after it was sent.
    """
    score = F.col("score")
    is_late = F.unix_micros("received_at") - F.unix_micros("sent_at") > micros(HOUR)
    scored = responses.score_valid_requests(
        requests.filter(F.col("sent_at").isNotNull()), models.load()
    )
    hourly_stats = (
        deduplicate_by_key(
            scored.select("request_id", "sent_at", "received_at", score), "request_id"
        )
        .groupBy(period_start("sent_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(is_flagged(score)).alias("n_toxic"),
            F.count_if(is_late).alias("n_late"),
            F.avg(score).alias("mean_probability"),
        )
    )
    return run.for_each_batch(
        hourly_stats, hourly_table(requests.sparkSession, run.output).commit
    )


def counter_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the output table of ``count_calls``."""
    schema = (
        "window_start timestamp, url_path string, n_calls bigint, n_errors bigint, "
        "total_seconds double"
    )
    path = storage.join_path(output_dir, "request_counters")
    day = F.unix_date(utc_day("window_start"))
    return UpsertTable(spark, path, schema, ["window_start", "url_path"], part=day)


def count_calls(access_log: DataFrame, run: StreamRunConfig) -> StreamingQuery:
    """Aggregate call count, error count and total duration per URL path and scrape interval."""
    counters = service_metrics.interval_counters(
        deduplicate_by_key(access_log, "entry_id")
    )
    return run.for_each_batch(
        counters, counter_table(access_log.sparkSession, run.output).commit
    )


def confusion_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the output table of ``track_confusion``."""
    schema = ", ".join(
        ["day date", *(f"{cell} bigint" for cell in evaluation.CONFUSION_CELLS)]
    )
    return UpsertTable(
        spark, storage.join_path(output_dir, "daily_confusion"), schema, ["day"]
    )


def _deduplicate_verdicts(verdicts: DataFrame) -> DataFrame:
    """Keep the latest valid verdict per request within each Arrow batch."""
    sort_keys = [(name, "descending") for name in labels.VERDICT_ORDER]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            latest_first = batch.sort_by(sort_keys)
            _, first_indices = np.unique(
                latest_first["request_id"].to_numpy(), return_index=True
            )
            yield latest_first.take(first_indices)

    return labels.filter_valid_verdicts(verdicts).mapInArrow(
        deduplicate_batches, verdicts.schema
    )


def _request_state_at(events: Column, delta: int) -> Column:
    """Derive a request's ``day``, ``prediction`` and true ``label`` from ``events``.

    The ``step`` field holds ``delta``, the amount to add to the matching confusion matrix cell.
    """
    return F.struct(
        F.array_max(events["day"]).alias("day"),
        F.array_max(events["prediction"]).alias("prediction"),
        F.array_max(events["verdict"])["label"].alias("label"),
        F.lit(delta).alias("step"),
    )


def track_confusion(
    requests: DataFrame, verdicts: DataFrame, models: ModelStore, run: StreamRunConfig
) -> StreamingQuery:
    """Maintain a daily confusion matrix of the service's predictions against the latest verdicts.

    The streams are unioned and aggregated by request rather than joined, so either side may arrive
    first. Each event is stored with its batch timestamp, which is stable across replays. An updated
    request can therefore decrement its previous cell and increment its current one, and a batch
    reads only the state of its own requests and the daily table.
    """
    daily_table = confusion_table(requests.sparkSession, run.output)
    cell_sums = [F.sum(cell).alias(cell) for cell in evaluation.CONFUSION_CELLS]
    cell_exprs = [
        f"if(label = {label} AND prediction = {predicted}, step, 0) AS {cell}"
        for cell, (label, predicted) in evaluation.CONFUSION_CELLS.items()
    ]

    def upsert_daily_counts(batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.selectExpr("day", *cell_exprs, "true AS touched")
        combined = changes.unionByName(
            daily_table.read(before=batch_id), allowMissingColumns=True
        )
        totals = combined.groupBy("day").agg(
            *cell_sums, F.max("touched").alias("touched")
        )
        daily_table.commit(totals.filter("touched"), batch_id)

    predictions = responses.score_valid_requests(requests, models.load()).select(
        "request_id",
        utc_day("received_at").alias("day"),
        is_flagged(F.col("score")).cast("int").alias("prediction"),
    )
    deduplicated_verdicts = _deduplicate_verdicts(verdicts).select(
        "request_id", labels.sortable_verdict().alias("verdict")
    )
    batch_timestamp = F.current_timestamp()
    event = F.struct(batch_timestamp.alias("batch"), "day", "prediction", "verdict")
    updated_requests = (
        predictions.unionByName(deduplicated_verdicts, allowMissingColumns=True)
        .select("request_id", event.alias("arrival"))
        .groupBy("request_id")
        .agg(F.collect_set("arrival").alias("arrivals"))
    )
    prior_events = F.filter("arrivals", lambda x: x["batch"] != batch_timestamp)
    deltas = F.array(
        _request_state_at(prior_events, -1), _request_state_at(F.col("arrivals"), +1)
    )
    return run.for_each_batch(
        updated_requests.select(F.inline(deltas)).dropna(), upsert_daily_counts
    )
