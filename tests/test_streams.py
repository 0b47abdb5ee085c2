"""Tests for streaming jobs with late data, duplicates, restarts and crashes."""

from datetime import timedelta
from functools import partial

import numpy as np
import pytest

from tests import made_up
from tests.comparing import sorted_rows
from tests.made_up import timestamp_at, naive_timestamp_at, make_request
from tonewatch.operators import blocking
from tonewatch.streaming import monitoring, strikes
from tonewatch.streaming.runner import StreamRunConfig, read_parquet_stream


class StreamHarness:
    """Manages the input, output and checkpoint directories of a streaming job."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.run = StreamRunConfig(str(base_dir / "output"), str(base_dir / "progress"))

    def stream(self, table="predict_requests"):
        (self.folder / table).mkdir(exist_ok=True)
        return read_parquet_stream(self.spark, str(self.folder / table), table)

    def deliver(self, rows, table="predict_requests"):
        batch_df = made_up.make_df(self.spark, table, rows).coalesce(1)
        batch_df.write.mode("append").parquet(str(self.folder / table))

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
        commits_dir = self.folder / "progress" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.iterdir():
            if path.name.strip(".").split(".")[0] == str(last_batch_id):
                path.unlink()


@pytest.fixture
def site(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_late_strike_backdates_block_time(spark, site, keyword_store):
    start_query = partial(strikes.flag_users, site.stream(), keyword_store, site.run)
    block_table = strikes.block_table(spark, site.run.output)
    # Strikes at 0, 12 and 24 hours span exactly one day, so they do not fit in a one-day window.
    site.deliver(
        [
            make_request(n, "grr", hours)
            for n, hours in enumerate([0, 12, 24, 100, 100, 100])
        ]
    )
    start_query().awaitTermination()
    assert sorted_rows(block_table.read()) == [(1, naive_timestamp_at(100), 6)]

    site.forget_last_commit()
    site.deliver(
        [
            make_request(0, "grr", 0),
            make_request(7, "grr", 30),
            make_request(8, "fine", 1),
        ]
    )
    start_query().awaitTermination()
    assert sorted_rows(block_table.read()) == [(1, naive_timestamp_at(30), 7)]


@pytest.mark.parametrize(("needed", "hours"), [(1, 1), (3, 24), (6, 5)])
def test_streaming_and_batch_block_times_match_brute_force(spark, site, needed, hours):
    strikes_by_user = {
        user: [(n * n * user) % 499 for n in range(2 * user)] for user in range(1, 60)
    }
    strikes_by_user[0] = [200 + n % 97 for n in range(2000)]
    rows = [
        make_request(0, "grr", hour, user)
        for user, times in strikes_by_user.items()
        for hour in times
    ]
    rule = blocking.StrikeRule(needed, timedelta(hours=hours))
    block_table = strikes.block_table(spark, site.run.output)
    blocked_df = strikes.detect_blocked_users(site.stream(), rule)
    for batch_index in range(3):
        site.deliver(rows[batch_index::3])
        site.run.for_each_batch(blocked_df, block_table.commit).awaitTermination()

    expected = set()
    for user, times in strikes_by_user.items():
        if violation_times := [
            t for t in set(times) if sum(t - hours < u <= t for u in times) >= needed
        ]:
            expected.add((user, naive_timestamp_at(min(violation_times)), len(times)))
    assert set(sorted_rows(block_table.read())) == expected
    assert len(rule.decisive(np.array(strikes_by_user[0]) * 3_600_000_000)[0]) == needed
    requests_df = made_up.make_df(spark, "predict_requests", rows)
    block_times_df = blocking.compute_block_times(
        requests_df, [needed, 10], rule.period
    )
    actual_df = block_times_df.selectExpr("user_id", "blocked_at[0]").dropna()
    assert set(sorted_rows(actual_df)) == {block[:2] for block in expected}


def test_overturned_verdict_updates_daily_confusion_matrix(spark, site, keyword_store):
    verdicts_df = site.stream("moderator_verdicts")
    start_query = partial(
        monitoring.track_confusion, site.stream(), verdicts_df, keyword_store, site.run
    )
    confusion_table = monitoring.confusion_table(spark, site.run.output)
    site.deliver([make_request(1, "grr")])
    site.deliver(
        [(1, 1, 1, timestamp_at(5)), (2, 2, 1, timestamp_at(5))], "moderator_verdicts"
    )
    start_query().awaitTermination()
    assert sorted_rows(confusion_table.read()) == [(timestamp_at(0).date(), 1, 0, 0, 0)]

    site.forget_last_commit()
    site.deliver([make_request(1, "grr"), make_request(2, "fine")])
    site.deliver(
        [(3, 1, 0, timestamp_at(6)), (4, 2, 0, timestamp_at(4))], "moderator_verdicts"
    )
    start_query().awaitTermination()
    assert sorted_rows(confusion_table.read()) == [(timestamp_at(0).date(), 0, 1, 1, 0)]
