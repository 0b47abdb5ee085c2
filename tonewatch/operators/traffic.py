"""Reports on scoring traffic: users to block, and daily score and vocabulary drift.

Each report takes raw requests and counts duplicates once. Window functions run only over tables
that are already aggregated to one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions import text
from tonewatch.functions.clock import utc_day
from tonewatch.functions.decisions import is_flagged, round_for_response
from tonewatch.model.classifier import Classifier
from tonewatch.operators import responses, vocabulary
from tonewatch.sources import requests as bodies
from tonewatch.sources import storage

# A user is blocked once their flagged requests reach both this count and share of valid requests.
MIN_TOXIC_REQUESTS = 3
MIN_TOXIC_SHARE = 0.5

# HyperLogLog with 2^14 registers: a standard error of 0.8%.
_SKETCH_BITS = 14


def _day() -> Column:
    return utc_day("received_at").alias("day")


def find_repeat_offenders(
    requests: DataFrame,
    classifier: Classifier,
    min_toxic: int = MIN_TOXIC_REQUESTS,
    min_share: float = MIN_TOXIC_SHARE,
) -> DataFrame:
    """Return users whose flagged requests meet both the ``min_toxic`` count and ``min_share``."""
    scored = responses.score_valid_requests(
        requests.filter(F.col("user_id").isNotNull()), classifier
    )
    flagged = is_flagged(F.col("score"))
    user_stats = (
        scored.select("request_id", "user_id", "received_at", "score")
        .dropDuplicates(["request_id"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(flagged).alias("n_toxic"),
            F.max("score").alias("max_hate_probability"),
            F.max(F.when(flagged, F.col("received_at"))).alias("last_toxic_at"),
        )
    )
    n_toxic = F.col("n_toxic")
    return user_stats.filter(
        (n_toxic >= min_toxic) & (n_toxic / F.col("n_requests") >= min_share)
    )


def _ks_distance(left_pmf: Column, right_pmf: Column) -> Column:
    """Compute the Kolmogorov-Smirnov distance between two value-to-probability maps."""
    differences = F.map_zip_with(
        left_pmf,
        right_pmf,
        lambda _, left, right: F.zeroifnull(left) - F.zeroifnull(right),
    )

    def accumulate(acc: Column, entry: Column) -> Column:
        cdf_diff = acc["gap"] + entry["value"]
        return F.struct(
            cdf_diff.alias("gap"),
            F.greatest(acc["widest"], F.abs(cdf_diff)).alias("widest"),
        )

    return F.aggregate(
        F.sort_array(F.map_entries(differences)),
        F.struct(F.lit(0.0).alias("gap"), F.lit(0.0).alias("widest")),
        accumulate,
        lambda acc: F.least(acc["widest"], F.lit(1.0)),
    )


def daily_drift(requests: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute each day's toxic share, mean score and score ``drift`` from the previous day.

    Drift uses the rounded response probabilities, so a day's distribution has at most 1,001 values.
    """
    score = F.col("score")
    histogram = (
        responses.score_valid_requests(requests, classifier)
        .select("request_id", _day(), score)
        .dropDuplicates(["request_id"])
        .groupBy("day", round_for_response(score).alias("level"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_flagged(score)).alias("n_toxic"),
            F.sum(score).alias("score_sum"),
        )
    )
    daily_stats = histogram.groupBy("day").agg(
        F.sum("n").alias("n_requests"),
        (F.sum("n_toxic") / F.sum("n")).alias("toxic_share"),
        (F.sum("score_sum") / F.sum("n")).alias("mean_probability"),
        F.map_from_entries(F.collect_list(F.struct("level", "n"))).alias("counts"),
    )
    shares = F.transform_values("counts", lambda _, n: n / F.col("n_requests"))
    return (
        daily_stats.withColumn("shares", shares)
        .withColumn("shares_before", F.lag("shares").over(Window.orderBy("day")))
        .withColumn("drift", _ks_distance(F.col("shares"), F.col("shares_before")))
        .drop("counts", "shares", "shares_before")
    )


def _with_deduplication_weights(requests: DataFrame) -> DataFrame:
    """Add a ``weight`` that sums to 1 per request, to deduplicate sums without shuffling text.

    Every delivery has weight 1. Duplicates are detected from the IDs alone, and each duplicated
    request gets a correction row whose negative weight cancels the extra copies.
    """
    deliveries = requests.select("request_id", _day(), "body")
    weights = deliveries.groupBy("request_id").agg((1 - F.count("*")).alias("weight"))
    duplicates = storage.materialize(weights.filter(F.col("weight") < 0), "repeats")
    candidates = storage.prune_by_id_ranges(
        deliveries, duplicates.select("request_id")
    ).distinct()
    corrections = candidates.join(duplicates, "request_id")
    return deliveries.withColumn("weight", F.lit(1)).unionByName(corrections)


def count_unseen_words(
    requests: DataFrame, comments: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Count each day's out-of-vocabulary words (not in ``comments``) and find the most frequent.

    Both sides are aggregated before the join, so each word appears at most once per day.
    """
    words = text.extract_words("content", stop_words)
    vocab = comments.select(
        F.explode(words).alias("word"), F.lit(True).alias("known")
    ).distinct()
    # A request with no words produces a null word, which keeps its day in the result.
    word_counts = (
        bodies.valid_requests(_with_deduplication_weights(requests))
        .select("day", "weight", F.explode_outer(words).alias("word"))
        .groupBy("day", "word")
        .agg(F.sum(F.nvl2("word", "weight", F.lit(0))).alias("n_occurrences"))
    )
    is_unseen = F.col("word").isNotNull() & F.col("known").isNull()
    return (
        word_counts.join(vocab, "word", "left")
        .groupBy("day")
        .agg(
            F.sum("n_occurrences").alias("n_words"),
            F.sum(F.when(is_unseen, F.col("n_occurrences")).otherwise(0)).alias(
                "n_unseen"
            ),
            F.count_if(is_unseen).alias("n_distinct_unseen"),
            vocabulary.most_frequent_word(among=is_unseen).alias("top_unseen_word"),
        )
    )


def vocabulary_growth(requests: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Estimate daily ``distinct_words`` and cumulative ``distinct_words_so_far``.

    Request bodies are parsed once. For each day, a partition emits only its request IDs, which are
    counted exactly, and one HyperLogLog sketch of its words, which is unaffected by duplicates.
    """
    words = bodies.valid_requests(requests).select(
        _day(),
        "request_id",
        F.posexplode_outer(text.extract_words("content", stop_words)).alias(
            "place", "word"
        ),
    )
    first_row_id = F.when(F.zeroifnull("place") == 0, F.col("request_id"))
    partial_aggs = words.groupBy("day", F.spark_partition_id().alias("task")).agg(
        F.hll_sketch_agg("word", _SKETCH_BITS).alias("sketch"),
        F.collect_list(first_row_id).alias("ids"),
    )
    materialized_df = storage.materialize(partial_aggs, "vocabulary-sketches")
    sketches = materialized_df.groupBy("day").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    request_ids = materialized_df.select(
        "day", F.explode_outer("ids").alias("request_id")
    )
    counts = request_ids.groupBy("day").agg(
        F.count_distinct("request_id").alias("n_requests")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("day"))
    return counts.join(sketches, "day").select(
        "day",
        "n_requests",
        F.hll_sketch_estimate("sketch").alias("distinct_words"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_words_so_far"),
    )


def frequent_toxic_words(
    requests: DataFrame, classifier: Classifier, min_share: float = 0.002
) -> DataFrame:
    """Return words making up at least ``min_share`` of the ``total_words`` in flagged requests."""
    flagged = responses.score_valid_requests(requests, classifier).filter(
        is_flagged(F.col("score"))
    )
    texts = flagged.select("request_id", "content").distinct()
    counts = vocabulary.count_occurrences(
        texts, text.extract_words("content", classifier.stop_words)
    )
    counts = storage.materialize(counts, "toxic-words")
    total = counts.agg(F.sum("n_occurrences")).first()[0]
    return counts.withColumn("total_words", F.lit(total).cast("bigint")).filter(
        F.col("n_occurrences") / F.col("total_words") >= min_share
    )
