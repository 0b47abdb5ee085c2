"""Tests for the physical plan properties that let the jobs scale to a large cluster."""

import pytest

from tonewatch.functions import text
from tonewatch.operators import (
    blocking,
    datasets,
    evaluation,
    explanations,
    responses,
    traffic,
    vocabulary,
)
from tonewatch.plans import preparation
from tonewatch.sources import tables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_operators(plan, name):
    """Count the operators with the given name in a formatted plan."""
    return plan.count(f") {name}\n")


def test_scoring_parses_and_traverses_forest_once_without_shuffle(
    spark, data_dir, keyword_store, plan_of
):
    requests_df = tables.read_table(spark, data_dir, "predict_requests")
    flagged_df = responses.score_valid_requests(
        requests_df, keyword_store.load()
    ).filter("score > 0.5")
    plan = plan_of(flagged_df.select("request_id", "score"))
    assert "Exchange" not in plan
    assert plan.count("from_json(") == 1
    assert plan.count("walk_forest(") == plan.count("parse_rejects(") == 1
    assert count_operators(plan, "ArrowEvalPython") == 2
    assert "ReadSchema: struct<request_id:bigint,body:string>" in plan


def test_explanations_and_scores_share_one_forest_traversal(
    spark, data_dir, keyword_store, plan_of
):
    requests_df = tables.read_table(spark, data_dir, "predict_requests")
    plan = plan_of(
        explanations.explain_flagged_requests(requests_df, keyword_store.load())
    )
    assert plan.count("walk_forest(") == plan.count("from_json(") == 1


def test_block_list_does_not_shuffle_text_columns(
    spark, data_dir, keyword_store, plan_of
):
    requests_df = tables.read_table(spark, data_dir, "predict_requests")
    plan = plan_of(traffic.find_repeat_offenders(requests_df, keyword_store.load()))
    shuffle_inputs = [
        section.splitlines()[0] for section in plan.split(") Exchange\n")[1:]
    ]
    assert shuffle_inputs
    assert not any(
        "content" in columns or "body" in columns for columns in shuffle_inputs
    )


def test_backtest_avoids_explode_and_broadcast(spark, data_dir, keyword_store, plan_of):
    requests_df = tables.read_table(spark, data_dir, "predict_requests")
    verdicts_df = tables.read_table(spark, data_dir, "moderator_verdicts")
    plan = plan_of(blocking.backtest(requests_df, verdicts_df, keyword_store.load()))
    assert "Broadcast" not in plan
    assert "explode" not in plan


def test_unseen_words_shuffles_bodies_only_for_duplicate_requests(
    spark, data_dir, plan_of
):
    requests_df = tables.read_table(spark, data_dir, "predict_requests")
    comments_df = tables.read_table(spark, data_dir, "labelled_comments")
    plan = plan_of(traffic.count_unseen_words(requests_df, comments_df, []))
    sections = plan.split(") Exchange\n")
    shuffle_inputs = [section.splitlines()[0] for section in sections[1:]]
    assert not any("content" in columns for columns in shuffle_inputs)
    [body_shuffle_index] = [
        n for n, columns in enumerate(shuffle_inputs) if "body" in columns
    ]
    assert (
        "BroadcastHashJoin" in sections[body_shuffle_index]
        and "LeftSemi" in sections[body_shuffle_index]
    )


def test_stop_word_filter_uses_set_lookup(spark, data_dir, plan_of):
    comments_df = tables.read_table(spark, data_dir, "labelled_comments")
    assert "INSET" in plan_of(
        comments_df.select(text.extract_terms("content", tables.english_stop_words()))
    )


def test_label_counts_reads_only_label_column(spark, data_dir, plan_of):
    assert "ReadSchema: struct<label:int>" in plan_of(
        preparation.label_counts(spark, data_dir)
    )


def test_class_position_partitions_by_block_and_prunes_text(spark, data_dir, plan_of):
    comments_df = tables.read_table(spark, data_dir, "labelled_comments")
    plan = plan_of(
        datasets.with_class_position(comments_df).select("comment_id", "position")
    )
    windows = [line for line in plan.splitlines() if "windowspecdefinition" in line]
    assert windows
    assert all("_block" in window for window in windows)
    assert "In(label, [0,1])" in plan
    assert "content" not in plan


def test_roc_curve_and_vocabulary_avoid_unscalable_operators(spark, data_dir, plan_of):
    scores_df = evaluation.clean_scores(
        tables.read_table(spark, data_dir, "past_scores")
    )
    comments_df = tables.read_table(spark, data_dir, "labelled_comments")
    for df in (
        evaluation.roc_curve(scores_df, ["run_id"]),
        vocabulary.top_tfidf_words(comments_df, []),
    ):
        plan = plan_of(df)
        for forbidden in (
            "SinglePartition",
            "CartesianProduct",
            "NestedLoop",
            "EvalPython",
        ):
            assert forbidden not in plan
