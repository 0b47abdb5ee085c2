"""The strike rule that blocks a user after repeated toxic comments, and its backtest."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.clock import micros, period_start
from tonewatch.functions.decisions import is_flagged
from tonewatch.model.classifier import Classifier
from tonewatch.operators import labels, ordering, responses
from tonewatch.sources import storage

STRIKE_LIMITS = (1, 2, 3, 5, 10)


@dataclass(frozen=True)
class StrikeRule:
    """Blocks a user as soon as they accumulate ``strikes`` strikes in less than ``period``."""

    strikes: int = 3
    period: timedelta = timedelta(hours=24)

    def __post_init__(self) -> None:
        if self.strikes < 1 or self.period <= timedelta(0):
            raise ValueError(
                "a strike rule needs at least one strike and a positive period"
            )

    def decisive(self, timestamps: np.ndarray) -> tuple[np.ndarray, bool]:
        """Return the strike timestamps to retain and whether the last one triggers a block.

        Timestamps are in epoch microseconds. Additional strikes can only move a block earlier, so
        those after the triggering strike are dropped. At most ``strikes`` remain per period.
        """
        timestamps = np.sort(timestamps)
        window_ends = timestamps[self.strikes - 1 :]
        violations = np.flatnonzero(
            window_ends - timestamps[: len(window_ends)] < micros(self.period)
        )
        return (
            (timestamps[: violations[0] + self.strikes], True)
            if len(violations)
            else (timestamps, False)
        )


def compute_block_times(
    strikes_df: DataFrame, limits: Sequence[int], period: timedelta
) -> DataFrame:
    """Compute each user's ``blocked_at`` for every limit from strikes (``user_id``, ``sent_at``).

    Strikes are bucketed into tumbling windows of one period. Only the first ``max(limits)`` per
    user and window are kept, since they already trigger a block. This bounds skew: even a user with
    a third of all traffic keeps only a few rows per day.
    """
    bucketed_df = strikes_df.withColumn("stretch", period_start("sent_at", period))
    first_strikes_df = ordering.top_n_per_group(
        bucketed_df, ["user_id", "stretch"], ["sent_at"], max(limits), "n"
    )
    user_window = Window.partitionBy("user_id").orderBy("sent_at")
    sent_micros = F.unix_micros("sent_at")
    spans = F.array(
        *(
            sent_micros - F.lag(sent_micros, limit - 1).over(user_window)
            for limit in limits
        )
    )
    block_conditions = (F.col("spans")[i] < micros(period) for i in range(len(limits)))
    block_times = F.array(
        *(F.min(F.when(condition, F.col("sent_at"))) for condition in block_conditions)
    )
    return (
        first_strikes_df.withColumn("spans", spans)
        .groupBy("user_id")
        .agg(block_times.alias("blocked_at"))
    )


def _aggregate_outcome(limit: int, blocked_at: Column) -> Column:
    """Return a struct of outcome counts for one strike limit.

    Expects the request rows plus one row with a null ``sent_at`` for each user with strikes.
    """
    is_request = F.col("sent_at").isNotNull()
    is_stopped = F.coalesce(F.col("sent_at") > blocked_at, F.lit(False))
    is_passed = is_request & ~is_stopped
    is_toxic = F.col("label") == 1
    is_normal = F.col("label") == 0
    conditions = {
        "n_blocked_users": ~is_request & blocked_at.isNotNull(),
        "n_stopped": is_stopped,
        "n_passed": is_passed,
        "stopped_toxic": is_stopped & is_toxic,
        "stopped_normal": is_stopped & is_normal,
        "passed_toxic": is_passed & is_toxic,
        "passed_normal": is_passed & is_normal,
    }
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return F.struct(F.lit(limit).alias("strike_limit"), *counts)


def backtest(
    requests_df: DataFrame,
    verdicts_df: DataFrame,
    classifier: Classifier,
    limits: Sequence[int] = STRIKE_LIMITS,
    period: timedelta = StrikeRule.period,
) -> DataFrame:
    """Count permanently blocked users and stopped and passed requests for each strike limit.

    A request is stopped if it was sent after its user was blocked. Verdicts only supply ground
    truth labels. Requests are scored once for all limits, and their text is not shuffled.

    The verdict and user tables grow with traffic and take many times their stored size in memory,
    so they are joined to the requests with sort-merge joins and never broadcast.
    """
    limits = sorted({StrikeRule(limit, period).strikes for limit in limits})
    scored_df = responses.score_valid_requests(
        requests_df.dropna(subset=["user_id", "sent_at"]), classifier
    )
    is_strike = is_flagged(F.col("score")).alias("is_strike")
    projected_df = scored_df.select("request_id", "user_id", "sent_at", is_strike)
    labels_df = labels.get_latest_verdicts(verdicts_df).select(
        "request_id", "verdict.label"
    )
    labelled_df = projected_df.dropDuplicates(["request_id"]).join(
        labels_df.hint("merge"), "request_id", "left"
    )
    traffic_df = storage.materialize(labelled_df, "judged-traffic")
    strikes_df = traffic_df.filter("is_strike").select("user_id", "sent_at")
    block_times_df = storage.materialize(
        compute_block_times(strikes_df, limits, period), "block-times"
    )

    # Nothing after this join requires partitioning by user, so Spark can split skewed partitions.
    joined_df = traffic_df.join(block_times_df.hint("merge"), "user_id", "left")
    combined_df = joined_df.unionByName(block_times_df, allowMissingColumns=True)
    outcomes = F.array(
        *(
            _aggregate_outcome(limit, F.col("blocked_at")[i])
            for i, limit in enumerate(limits)
        )
    )
    return combined_df.agg(outcomes.alias("outcomes")).select(F.inline("outcomes"))
