"""Analyze past training runs using their scores on held-out comments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.decisions import is_flagged, predicted_class, service_label
from tonewatch.operators import evaluation, ordering
from tonewatch.sources import run_log, storage


def build_log_entries(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Build run log entries (four metrics and three parameters) for every run that has scores."""
    metrics = evaluation.round_metrics_for_log(
        evaluation.summarize_metrics(scores, ["run_id"])
    )
    names = [*run_log.METRICS, *run_log.PARAMETERS]
    entries = metrics.join(runs, "run_id").unpivot(
        ["run_id", "experiment"], names, "name", "value"
    )
    kind = F.when(F.col("name").isin(*run_log.METRICS), "metric").otherwise("param")
    return entries.withColumn("kind", kind)


def compare_decision_rules(past_scores: DataFrame) -> DataFrame:
    """Return the predicted class and service label for each score, and whether they disagree."""
    score = F.col("score")
    scored = past_scores.filter(evaluation.is_valid_probability()).select(
        "run_id", "comment_id", score
    )
    return scored.distinct().select(
        "run_id",
        "comment_id",
        predicted_class(score).alias("prediction"),
        service_label(score).alias("service_label"),
        ((predicted_class(score) == 1) & ~is_flagged(score)).alias("rules_differ"),
    )


def compare_runs(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each run's fixes and regressions against the previous scored run of its experiment.

    The self-join key includes both run and comment, which avoids skew even if one run dominates.
    """
    run_window = Window.partitionBy("experiment").orderBy("started_at", "run_id")
    run_pairs = storage.materialize(
        runs.join(scores.select("run_id").distinct(), "run_id")
        .select("run_id", F.lag("run_id").over(run_window).alias("previous_run_id"))
        .filter(F.col("previous_run_id").isNotNull()),
        "run-successions",
    )
    is_correct = predicted_class(F.col("score")) == F.col("label")
    current_df = scores.select(
        "run_id", "comment_id", "score", is_correct.alias("is_right")
    )
    previous_df = current_df.toDF(
        "previous_run_id", "comment_id", "previous_score", "was_right"
    )
    return (
        current_df.join(run_pairs, "run_id")
        .join(previous_df, ["previous_run_id", "comment_id"], "left")
        .groupBy("run_id", "previous_run_id")
        .agg(
            F.count("previous_score").alias("n_shared"),
            F.count_if(F.col("is_right") & ~F.col("was_right")).alias("n_fixed"),
            F.count_if(~F.col("is_right") & F.col("was_right")).alias("n_broken"),
            F.avg(F.abs(F.col("score") - F.col("previous_score"))).alias(
                "mean_score_change"
            ),
        )
    )


def worst_errors(scores: DataFrame, comments: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each run's ``top_n`` most confident false positives and false negatives, with text."""
    score = F.col("score")
    is_normal = F.col("label") == 0
    errors = scores.filter(predicted_class(score) != F.col("label")).withColumns(
        {
            "error_kind": F.when(is_normal, "false_positive").otherwise(
                "false_negative"
            ),
            "doubt": F.when(is_normal, -score).otherwise(score),
        }
    )
    group_keys = ["run_id", "error_kind"]
    ranked = ordering.top_n_per_group(
        errors, group_keys, ["doubt", "comment_id"], top_n, "error_rank"
    )
    top_errors = storage.materialize(ranked, "worst-errors")
    # A left join cannot broadcast its left side, so semi-join first to get the few texts needed.
    texts = comments.select("comment_id", "content").join(
        top_errors, "comment_id", "left_semi"
    )
    return top_errors.join(texts, "comment_id", "left").select(
        *group_keys, "error_rank", "comment_id", "score", "content"
    )
