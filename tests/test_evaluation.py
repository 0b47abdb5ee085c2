"""Test metrics against MLlib evaluators, and approximations against exact values."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from tests import brute_force, made_up
from tests.comparing import sorted_rows
from tonewatch.functions.metrics import round_for_logging
from tonewatch.operators import evaluation
from tonewatch.plans import inputs, runs, traffic
from tonewatch.sources import tables


def _make_synthetic_runs():
    rng = np.random.default_rng(5)
    labels = rng.integers(2, size=3000)
    imbalanced_labels = (rng.random(3000) < 0.01).astype(int)
    scores = np.clip(rng.normal(0.4 + 0.2 * labels, 0.2), 0, 1)
    return {
        "spread": (scores, labels),
        "many ties": (scores.round(1), labels),
        "timid": (0.5 + (scores - 0.5) / 1000, labels),
        "rare class": (
            np.clip(rng.normal(0.3 + 0.3 * imbalanced_labels, 0.1), 0, 1),
            imbalanced_labels,
        ),
        "separable": (0.1 * rng.random(3000) + 0.8 * labels, labels),
        "backwards pair": (np.array([0.9, 0.1]), np.array([0, 1])),
        "one score": (np.full(10, 0.5), np.arange(10) % 2),
        "one class": (scores[:10], np.ones(10, dtype=int)),
    }


RUNS = list(_make_synthetic_runs().values())
ONE_SCORE = len(RUNS) - 2
ONE_CLASS = len(RUNS) - 1


@pytest.fixture(scope="module")
def scores_dir(spark, tmp_path_factory):
    rows = [
        (run_id, n, int(label), float(score))
        for run_id, run in enumerate(RUNS)
        for n, (score, label) in enumerate(zip(*run, strict=True))
    ]
    dirty_rows = [
        *rows[:50],
        (0, -1, None, 0.5),
        (0, -2, 1, None),
        (0, -3, 1, float("nan")),
    ]
    folder = tmp_path_factory.mktemp("scores")
    made_up.make_df(spark, "past_scores", rows + dirty_rows).write.parquet(
        f"{folder}/past_scores.parquet"
    )
    return str(folder)


def test_metrics_match_mllib_evaluators(spark, scores_dir):
    scores = inputs.read_run_scores(spark, scores_dir).filter("run_id = 1")
    summary = evaluation.summarize_metrics(scores, ["run_id"]).first()
    predictions = scores.withColumn("prediction", (F.col("score") > 0.5).cast("double"))
    metric_names = {
        "f1_score": "f1",
        "precision": "weightedPrecision",
        "recall": "weightedRecall",
    }
    for column, mllib_name in metric_names.items():
        expected = MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(
            predictions
        )
        assert summary[column] == pytest.approx(expected, abs=1e-12)
    auc_evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert summary.auc == pytest.approx(auc_evaluator.evaluate(scores), abs=1e-12)


def test_logged_metrics_round_half_to_even(spark):
    values = made_up.make_df(
        spark, "value double", [(0.8125,), (0.8125 + 2e-16,), (0.1875,)]
    )
    assert sorted_rows(values.select(round_for_logging(F.col("value")))) == [
        (0.188,),
        (0.812,),
        (0.812,),
    ]


def test_binned_auc_approximates_exact_auc(spark, scores_dir):
    actual = {row.run_id: row for row in runs.auc_binned(spark, scores_dir).collect()}
    for run_id, (scores, labels) in enumerate(RUNS):
        exact = None if run_id == ONE_CLASS else brute_force.auc(scores, labels)
        assert actual[run_id].n_comments == len(scores)
        assert actual[run_id].auc == pytest.approx(exact, abs=0.0025)


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(spark, scores_dir):
    rows = runs.approx_score_quantiles(spark, scores_dir).collect()
    assert len(rows) == (2 * len(RUNS) - 1) * len(runs.QUANTILE_PERCENTS)
    for row in rows:
        scores, labels = RUNS[row.run_id]
        class_scores = scores[labels == row.label]
        quantile = row.percent / 100
        assert row.n_comments == len(class_scores)
        assert row.score in class_scores
        assert (class_scores < row.score).sum() <= (quantile + 0.001) * len(
            class_scores
        ) + 1
        assert (class_scores <= row.score).sum() >= (quantile - 0.001) * len(
            class_scores
        ) - 1


def test_calibration_minimizes_log_loss(spark, scores_dir):
    curves = runs.calibrate_scores(spark, scores_dir).collect()
    assert sorted(curve.run_id for curve in curves) == list(range(ONE_SCORE))
    for curve in curves:
        scores, labels = RUNS[curve.run_id]
        n_toxic = labels.sum()
        n_normal = (1 - labels).sum()
        targets = np.where(
            labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_normal + 2)
        )
        coefficients, loss = brute_force.fit_logistic_regression(scores, targets)
        assert [curve.slope, curve.intercept] == pytest.approx(coefficients, rel=1e-7)
        assert curve.log_loss == pytest.approx(loss, abs=1e-11)


def test_approx_vocabulary_size_is_within_tolerance(spark, data_dir):
    stop_words = set(tables.read_stop_words(spark, data_dir))
    texts_by_day = defaultdict(list)
    for *_, received_at, body in set(
        sorted_rows(inputs.read_requests(spark, data_dir))
    ):
        status, text = brute_force.parse_body(body)
        if status == "ok":
            texts_by_day[received_at.date()].append(text)

    rows = traffic.approx_vocabulary_size(spark, data_dir).orderBy("day").collect()
    seen_words = set()
    for row, (day, texts) in zip(rows, sorted(texts_by_day.items()), strict=True):
        words = set(brute_force.extract_words(" ".join(texts), stop_words))
        seen_words |= words
        assert (row.day, row.n_requests) == (day, len(texts))
        assert row.distinct_words == pytest.approx(len(words), rel=0.03)
        assert row.distinct_words_so_far == pytest.approx(len(seen_words), rel=0.03)
