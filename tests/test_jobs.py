"""Tests for batch job output, including behavior on interruption and rerun."""

from dataclasses import replace

import pytest

from tests import made_up
from tests.comparing import sorted_rows
from tests.made_up import timestamp_at, make_request
from tonewatch.jobs import (
    feedback,
    scoring,
)
from tonewatch.operators import responses
from tonewatch.sources import storage
from tonewatch.sources.model_store import ModelError


@pytest.fixture
def requests(spark):
    rows = [
        make_request(1, "GRR"),
        make_request(1, "GRR"),
        make_request(2, "boo"),
        make_request(3, None),
    ]
    return made_up.make_df(spark, "predict_requests", rows)


def run_until_after(job, target, step_name):
    """Run a job and interrupt it as soon as the named step on ``target`` returns."""
    original = getattr(target, step_name)

    def call_then_interrupt(*args, **kwargs):
        original(*args, **kwargs)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(target, step_name, call_then_interrupt)
        job()


def test_scoring_is_idempotent(spark, requests, keyword_store, tmp_path):
    for _ in range(2):
        responses_df = scoring.score_requests(requests, keyword_store, str(tmp_path))
    assert sorted_rows(responses_df.select(responses.RESPONSE_COLUMNS)) == [
        (1, "ok", 0.1, 0.9, "Toxic comment"),
        (2, "ok", 0.8, 0.2, "Normal comment"),
        (3, "invalid", None, None, None),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/responses/outcome=quarantine")
    assert sorted_rows(quarantine_df.select("reason", "body")) == [
        ("bad_text", '{"text": null}')
    ]


def test_scoring_without_a_model_writes_nothing(requests, empty_store, tmp_path):
    with pytest.raises(ModelError, match="has not been published"):
        scoring.score_requests(requests, empty_store, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_rescoring_preserves_previous_label_on_rerun(requests, empty_store, tmp_path):
    empty_store.publish(made_up.make_keyword_model("grr"))
    scoring.rescore(requests.filter("request_id = 1"), empty_store, str(tmp_path))
    new_model_id = empty_store.publish(made_up.make_keyword_model("boo"))
    for _ in range(2):
        assert sorted_rows(scoring.rescore(requests, empty_store, str(tmp_path))) == [
            (1, new_model_id, 0.2, "Normal comment", "Toxic comment"),
            (2, new_model_id, 0.9, "Toxic comment", None),
        ]


def test_rescoring_skips_already_scored_requests(
    requests, keyword_store, tmp_path, monkeypatch
):
    scored_ids, with_score = [], responses.with_score

    def spy_with_score(df, classifier):
        scored_ids.append({row.request_id for row in df.collect()})
        return with_score(df, classifier)

    monkeypatch.setattr(responses, "with_score", spy_with_score)
    for input_df in (requests.filter("request_id = 1"), requests, requests):
        scoring.rescore(input_df, keyword_store, str(tmp_path))
    assert scored_ids == [{1}, {2}, set()]


@pytest.mark.parametrize("max_ids", [storage.MAX_BROADCAST_IDS, 0])
def test_upsert_handles_out_of_order_and_duplicate_verdicts(
    spark, requests, tmp_path, monkeypatch, max_ids
):
    monkeypatch.setattr(storage, "MAX_BROADCAST_IDS", max_ids)
    newer = [
        (1, 1, 1, timestamp_at(9)),
        (2, 3, 1, timestamp_at(9)),
        (3, None, 1, timestamp_at(9)),
        (4, 2, -1, timestamp_at(9)),
    ]
    older = [(5, 1, 0, timestamp_at(8)), (6, 1, 0, None), (7, 99, 0, timestamp_at(8))]
    table = feedback.TrainingTable(spark, str(tmp_path))
    table.set_dataset(made_up.make_df(spark, "labelled_comments", [(1, "hi", 0, None)]))
    for batch in (newer, older, older):
        table.apply(made_up.make_df(spark, "moderator_verdicts", batch), requests)
    assert sorted_rows(table.read()) == [
        ("dataset", 1, "hi", 0),
        ("verdict", 1, "GRR", 1),
    ]
    assert sorted_rows(table.ignored_verdicts().select("verdict_id", "reason")) == [
        (2, "unknown_or_invalid_request"),
        (3, "missing_request"),
        (4, "bad_label"),
        (7, "unknown_or_invalid_request"),
    ]
