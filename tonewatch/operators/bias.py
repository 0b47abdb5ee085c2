"""Per-word model bias metrics: false positives on harmless uses, false negatives on toxic uses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions import text
from tonewatch.functions.decisions import round_for_comparison, is_flagged
from tonewatch.model.classifier import Classifier, with_score
from tonewatch.operators import evaluation
from tonewatch.sources import storage

MIN_COMMENTS = 10


def _toxic_above() -> Column:
    """Count the group's higher-scoring toxic comments from ranked counts. Ties count as half."""
    return F.col("toxic_so_far") - F.col("toxic") / 2


def _bias_aggregates() -> list[Column]:
    """Return bias metric aggregates over a word's ranked counts joined to overall score ranks."""
    toxic = F.col("toxic")
    normal = F.col("normal")
    flagged = is_flagged(F.col("score"))
    n_toxic, n_normal = F.sum(toxic), F.sum(normal)
    concordant_within = F.sum(normal * _toxic_above())
    below_other_toxic = F.sum(normal * F.col("all_toxic_above")) - concordant_within
    above_other_normal = F.sum(toxic * F.col("all_normal_below")) - concordant_within

    def compute_auc(
        concordant_pairs: Column, toxic_count: Column, normal_count: Column
    ) -> Column:
        return F.try_divide(concordant_pairs, toxic_count.cast("double") * normal_count)

    return [
        n_toxic.alias("n_toxic"),
        n_normal.alias("n_normal"),
        F.sum(F.when(flagged, normal).otherwise(0)).alias("false_positives"),
        F.sum(F.when(flagged, 0).otherwise(toxic)).alias("false_negatives"),
        compute_auc(concordant_within, n_toxic, n_normal).alias("within_auc"),
        compute_auc(below_other_toxic, F.max("all_toxic") - n_toxic, n_normal).alias(
            "false_alarm_auc"
        ),
        compute_auc(above_other_normal, n_toxic, F.max("all_normal") - n_normal).alias(
            "miss_auc"
        ),
    ]


def compute_word_bias(
    comments_df: DataFrame, classifier: Classifier, min_comments: int = MIN_COMMENTS
) -> DataFrame:
    """Compute error counts and three ROC AUCs for each word in at least ``min_comments`` comments.

    Each AUC compares pairs of one toxic and one normal comment:

    - ``within_auc`` (subgroup AUC): both contain the word.
    - ``false_alarm_auc`` (BPSN AUC): only the normal comment contains it.
    - ``miss_auc`` (BNSP AUC): only the toxic comment contains it.

    Pairs are never materialized. Their counts are derived from each comment's overall rank, minus
    the pairs within the word's subgroup. Frequent words are ranked in blocks of scores.
    """
    normal, score = F.col("normal"), F.col("score")
    words = F.array_distinct(
        text.extract_words("content", classifier.stop_words)
    ).alias("words")
    df = with_score(comments_df, classifier).select(
        "label", round_for_comparison(score).alias("score"), words
    )
    with storage.ScratchSpace(comments_df.sparkSession, "word-bias") as scratch:
        scored_df = scratch.materialize(df)
        overall_ranks_df = evaluation.ranked_counts(scored_df, [], scratch).select(
            "score",
            _toxic_above().alias("all_toxic_above"),
            (F.col("normal_total") - F.col("normal_so_far") + normal / 2).alias(
                "all_normal_below"
            ),
            F.col("toxic_total").alias("all_toxic"),
            F.col("normal_total").alias("all_normal"),
        )
        exploded_df = scored_df.withColumn("word", F.explode("words"))
        word_ranks_df = evaluation.ranked_counts(exploded_df, ["word"], scratch)
        frequent_df = word_ranks_df.filter(
            F.col("toxic_total") + F.col("normal_total") >= min_comments
        )
        joined_df = frequent_df.join(scratch.materialize(overall_ranks_df), "score")
        return storage.materialize(
            joined_df.groupBy("word").agg(*_bias_aggregates()), "word-bias"
        )
