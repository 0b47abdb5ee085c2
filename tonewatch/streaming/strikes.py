"""Flag users who post several toxic comments within a short time window."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tonewatch.functions.decisions import is_flagged
from tonewatch.operators import responses
from tonewatch.operators.blocking import StrikeRule
from tonewatch.session import ship_library
from tonewatch.sources import storage
from tonewatch.sources.batch_tables import UpsertTable
from tonewatch.sources.model_store import ModelStore
from tonewatch.streaming.runner import StreamRunConfig, deduplicate_by_key

# Per-user state: the strike count and the timestamps of strikes that can still affect a block.
_STATE_SCHEMA = "n_strikes bigint, times array<bigint>"


def block_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the output table of ``flag_users``."""
    path = storage.join_path(output_dir, "blocked_users")
    schema = "user_id bigint, blocked_at timestamp, n_strikes bigint"
    return UpsertTable(spark, path, schema, ["user_id"])


def detect_blocked_users(strikes: DataFrame, rule: StrikeRule) -> DataFrame:
    """Emit blocked users whose state changes, given a stream of strikes (``user_id``, ``sent_at``).

    Per-user state is kept in Spark's state store, so a batch accesses only its own users' state.
    Strikes are pre-aggregated before the shuffle to prevent skew from very active users.
    """
    ship_library(strikes.sparkSession)

    def pre_aggregate_strikes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sorted_batch = batch.sort_by("user_id")
            user_ids, counts = np.unique(
                sorted_batch["user_id"].to_numpy(), return_counts=True
            )
            times_by_user = np.split(
                sorted_batch["time"].to_numpy(), np.cumsum(counts)[:-1]
            )
            pruned_times = [
                rule.decisive(user_times)[0] for user_times in times_by_user
            ]
            yield pa.record_batch(
                {"user_id": user_ids, "n_strikes": counts, "times": pruned_times}
            )

    def update_user_state(
        key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        n_strikes, times = state.get if state.exists else (0, [])
        is_blocked = False
        for batch in batches:
            n_strikes += int(batch["n_strikes"].sum())
            merged_times = np.concatenate([np.array(times, np.int64), *batch["times"]])
            times, is_blocked = rule.decisive(merged_times)
        state.update((n_strikes, times.tolist()))
        if is_blocked:
            yield pd.DataFrame(
                {"user_id": key, "time": times[-1:], "n_strikes": [n_strikes]}
            )

    strike_times = strikes.select("user_id", F.unix_micros("sent_at").alias("time"))
    by_user = strike_times.mapInArrow(
        pre_aggregate_strikes, f"user_id bigint, {_STATE_SCHEMA}"
    ).groupBy("user_id")
    output_schema = "user_id bigint, time bigint, n_strikes bigint"
    blocked = by_user.applyInPandasWithState(
        update_user_state,
        output_schema,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return blocked.select(
        "user_id", F.timestamp_micros("time").alias("blocked_at"), "n_strikes"
    )


def flag_users(
    requests: DataFrame,
    models: ModelStore,
    run: StreamRunConfig,
    rule: StrikeRule = StrikeRule(),
) -> StreamingQuery:
    """Upsert users into the block table as soon as their flagged requests violate ``rule``."""
    strikes = (
        responses.score_valid_requests(
            requests.dropna(subset=["user_id", "sent_at"]), models.load()
        )
        .where(is_flagged(F.col("score")))
        .select("request_id", "user_id", "sent_at")
    )
    blocked = detect_blocked_users(deduplicate_by_key(strikes, "request_id"), rule)
    return run.for_each_batch(
        blocked, block_table(requests.sparkSession, run.output).commit
    )
