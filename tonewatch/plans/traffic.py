"""Queries that monitor the scoring service and its traffic."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.jobs import scoring
from tonewatch.operators import blocking, service_metrics, traffic
from tonewatch.plans import inputs
from tonewatch.sources import storage, tables
from tonewatch.sources.model_store import ModelStore


def users_to_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block list: users with 3 or more toxic requests and a toxic rate of at least 50%."""
    requests = inputs.read_requests(spark, data_dir)
    model_store = ModelStore(spark, data_dir)
    return scoring.write_block_list(
        requests, model_store, storage.scratch_path(spark, "blocking")
    )


def backtest_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and requests that would be blocked at 1, 2, 3, 5 or 10 strikes in 24 hours."""
    verdicts = tables.read_table(spark, data_dir, "moderator_verdicts")
    classifier = ModelStore(spark, data_dir).load()
    return blocking.backtest(
        inputs.read_requests(spark, data_dir), verdicts, classifier
    )


def daily_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's toxic share and score distribution drift from the previous day."""
    return traffic.daily_drift(
        inputs.read_requests(spark, data_dir), ModelStore(spark, data_dir).load()
    )


def unseen_word_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily out-of-vocabulary words: those absent from the labelled data, such as new slang."""
    return traffic.count_unseen_words(
        inputs.read_requests(spark, data_dir),
        inputs.read_usable_comments(spark, data_dir),
        tables.read_stop_words(spark, data_dir),
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct words in requests."""
    stop_words = tables.read_stop_words(spark, data_dir)
    return traffic.vocabulary_growth(inputs.read_requests(spark, data_dir), stop_words)


def approx_frequent_toxic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that make up at least 0.2% of word occurrences in flagged requests."""
    classifier = ModelStore(spark, data_dir).load()
    return traffic.frequent_toxic_words(
        inputs.read_requests(spark, data_dir), classifier
    )


def request_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call counts and a duration histogram from the deduplicated access log."""
    calls = (
        tables.read_table(spark, data_dir, "access_log").drop("logged_at").distinct()
    )
    return service_metrics.duration_histogram(calls)
