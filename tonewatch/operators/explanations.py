"""Global feature importance and per-request explanations for a forest, mapped back to words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions import text
from tonewatch.functions.decisions import round_for_comparison, is_flagged
from tonewatch.functions.metrics import safe_divide
from tonewatch.model.classifier import Classifier
from tonewatch.operators import features, vocabulary
from tonewatch.sources import requests as bodies


def _weighted_impurity(node: Column) -> Column:
    return (
        node["count_0"].cast("double")
        * node["count_1"]
        / (node["count_0"] + node["count_1"])
    )


def slot_importance(trees: DataFrame) -> DataFrame:
    """Compute ``n_splits`` and ``importance`` for each slot that one model's stored trees split on.

    A slot's importance is its share of a tree's Gini gain, averaged over trees with positive gain.
    """
    nodes = F.col("nodes")

    def compute_split_gain(node: Column) -> Column:
        left = F.get(nodes, node["left_child"])
        right = F.get(nodes, node["right_child"])
        gain = (
            _weighted_impurity(node)
            - _weighted_impurity(left)
            - _weighted_impurity(right)
        )
        return F.struct(node["slot"].alias("slot"), gain.alias("gain"))

    splits = F.transform(
        F.filter(nodes, lambda node: node["slot"].isNotNull()), compute_split_gain
    )
    tree_gain = F.aggregate("splits.gain", F.lit(0.0), lambda total, gain: total + gain)
    share = F.when(
        round_for_comparison(F.col("tree_gain")) > 0, F.col("gain") / F.col("tree_gain")
    )
    slots = (
        trees.select(splits.alias("splits"))
        .withColumn("tree_gain", tree_gain)
        .select("tree_gain", F.inline("splits"))
        .groupBy("slot")
        .agg(F.count("*").alias("n_splits"), F.sum(share).alias("shares"))
    )
    # Shares sum to 1 per tree, so their total counts trees. The window has at most one row per slot.
    n_trees = F.sum("shares").over(Window.partitionBy())
    return slots.select(
        "slot", "n_splits", safe_divide(F.col("shares"), n_trees).alias("importance")
    )


def with_top_word(
    slots: DataFrame, comments: DataFrame, stop_words: Sequence[str], num_features: int
) -> DataFrame:
    """Add each slot's most frequent word in ``comments`` as ``top_word``, and its count."""
    word_counts = vocabulary.count_occurrences(
        comments, text.extract_words("content", stop_words)
    )
    top_words = (
        features.with_slot(word_counts, "word", num_features)
        .groupBy("slot")
        .agg(
            vocabulary.most_frequent_word().alias("top_word"),
            F.max("n_occurrences").alias("top_word_count"),
        )
    )
    return slots.join(top_words, "slot", "left").fillna({"top_word_count": 0})


def _top_contributions(top_n: int) -> Column:
    """Return the ``top_n`` (``slot``, ``contribution``) pairs that raised a row's score most."""

    def add_sort_key(entry: Column) -> Column:
        contribution = entry["contributions"]
        sort_key = -round_for_comparison(contribution)
        return F.struct(
            sort_key.alias("order"),
            entry["slots"].alias("slot"),
            contribution.alias("contribution"),
        )

    entries = F.arrays_zip("slots", "contributions")
    positive_entries = F.filter(entries, lambda entry: entry["contributions"] > 0)
    reasons = F.filter(
        F.transform(positive_entries, add_sort_key), lambda x: x["order"] < 0
    )
    return F.slice(F.sort_array(reasons), 1, top_n)


def explain_flagged_requests(
    requests: DataFrame, classifier: Classifier, top_n: int = 3
) -> DataFrame:
    """For each flagged request, return the ``top_n`` slots of its terms that raised its score most.

    Each split on a decision path attributes its change in toxic probability to the split's slot.
    Top contributions are selected per row; only they are shuffled, to merge duplicate requests
    and hash collisions.
    """
    distinct_terms = F.array_distinct(
        text.extract_terms("content", classifier.stop_words)
    )
    terms = (
        classifier.with_term_counts(bodies.valid_requests(requests))
        .withColumn("explanation", classifier.explanation())
        .filter(is_flagged(F.col("explanation.score")))
        .withColumn("contributions", F.col("explanation.contributions"))
        .withColumn("reasons", _top_contributions(top_n))
        .select("request_id", "reasons", F.explode(distinct_terms).alias("term"))
    )
    return (
        features.with_slot(terms, "term", classifier.num_features)
        .withColumn(
            "reason_rank", F.array_position("reasons.slot", F.col("slot")).cast("int")
        )
        .filter(F.col("reason_rank") > 0)
        .withColumn(
            "contribution", F.get("reasons", F.col("reason_rank") - 1)["contribution"]
        )
        .groupBy("request_id", "reason_rank", "slot")
        .agg(F.min("term").alias("term"), F.max("contribution").alias("contribution"))
    )
