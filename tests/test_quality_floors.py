"""Check that models trained with production settings meet minimum AUC on the supplied comments."""

import pyarrow.parquet as pq
import pytest

from tests import background, brute_force
from tonewatch.plans import training

# Maps each query to its ROC AUC column and minimum acceptable value.
METRIC_THRESHOLDS = {
    training.train_and_publish_model: ("auc", 0.75),
    training.retrain_on_schedule: ("auc", 0.75),
    training.retrain_from_csv: ("auc", 0.7),
    training.tune_forest: ("auc", 0.65),
    training.compare_training_sets: ("auc", 0.75),
    training.retrain_and_promote: ("candidate_auc", 0.75),
}


@pytest.fixture(scope="module")
def result_of(spark, data_root):
    queries = [
        *METRIC_THRESHOLDS,
        training.cross_validate_forest,
        training.csv_to_responses,
    ]
    with background.running(spark, str(data_root / "sf0.01"), queries) as results:
        yield results


@pytest.mark.parametrize("query", METRIC_THRESHOLDS, ids=lambda query: query.__name__)
def test_held_out_auc_meets_threshold(result_of, query):
    column, min_auc = METRIC_THRESHOLDS[query]
    eligible_runs = result_of(query).filter("n_train >= 500").collect()
    assert min(row[column] for row in eligible_runs) >= min_auc


def test_every_fold_meets_auc_threshold(result_of):
    rows = result_of(training.cross_validate_forest).collect()
    for fold in range(3):
        scores_and_labels = [
            (row.hate_probability, row.label) for row in rows if row.fold == fold
        ]
        assert brute_force.auc(*zip(*scores_and_labels, strict=True)) >= 0.75


def test_csv_trained_model_meets_auc_threshold_on_verdicts(result_of, data_root):
    responses_df = result_of(training.csv_to_responses).filter("status = 'ok'")
    scores = dict(responses_df.select("request_id", "hate_probability").collect())
    verdicts = pq.read_table(
        data_root / "sf0.01" / "moderator_verdicts.parquet"
    ).to_pylist()
    scores_and_labels = [
        (scores[verdict["request_id"]], verdict["label"])
        for verdict in verdicts
        if verdict["request_id"] in scores and verdict["label"] in (0, 1)
    ]
    assert brute_force.auc(*zip(*scores_and_labels, strict=True)) >= 0.7
