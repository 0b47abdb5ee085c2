"""Scoring service metrics, computed from its access log."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.clock import period_start

# Upper bounds in seconds of the duration histogram: the Prometheus client's default buckets.
DURATION_BUCKETS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1,
    2.5,
    5,
    7.5,
    10,
)

SCRAPE_INTERVAL = timedelta(seconds=5)


def _valid_duration_seconds() -> Column:
    """Return the call duration if it is finite and non-negative, otherwise null."""
    duration = F.col("duration_s")
    return F.when((duration >= 0) & (duration < float("inf")), duration)


def _total_seconds() -> Column:
    return F.coalesce(F.sum(_valid_duration_seconds()), F.lit(0.0)).alias(
        "total_seconds"
    )


def duration_histogram(
    calls: DataFrame, buckets: Sequence[float] = DURATION_BUCKETS
) -> DataFrame:
    """Build a cumulative duration histogram by replica, method, path and status (0 if unknown)."""
    seconds = _valid_duration_seconds()
    status = F.coalesce("status_code", F.lit(0)).alias("status_code")
    return calls.groupBy("replica", "http_method", "url_path", status).agg(
        F.count("*").alias("n_calls"),
        F.count(seconds).alias("n_timed"),
        _total_seconds(),
        F.array(*(F.count_if(seconds <= bound) for bound in buckets)).alias(
            "bucket_counts"
        ),
    )


def interval_counters(
    calls: DataFrame, interval: timedelta = SCRAPE_INTERVAL
) -> DataFrame:
    """Aggregate calls, server errors and duration by path and interval. Supports streaming."""
    return calls.groupBy(
        period_start("logged_at", interval).alias("window_start"), "url_path"
    ).agg(
        F.count("*").alias("n_calls"),
        F.count_if(F.col("status_code") >= 500).alias("n_errors"),
        _total_seconds(),
    )
