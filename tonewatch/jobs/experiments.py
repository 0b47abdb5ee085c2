"""Jobs for hyperparameter tuning, cross-validation and training set comparison."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.jobs.training import Run
from tonewatch.model.classifier import with_selected_model_score
from tonewatch.model.settings import ModelSettings
from tonewatch.model.training import Fit, NoTrainingRowsError, fit_each
from tonewatch.operators import evaluation, labels, model_quality, splits
from tonewatch.sources import storage
from tonewatch.sources.model_store import ModelStore
from tonewatch.sources.run_log import RunLog, new_run_id

log = logging.getLogger(__name__)

# Lower-cost hyperparameter values to try during tuning.
CHEAPER_PARAMS = {"num_features": 5000, "num_trees": 20, "max_depth": 5}


def _evaluate_fits(fits: Sequence[Fit], test_df: DataFrame) -> list[Run]:
    results = model_quality.evaluate(test_df, [fit.classifier for fit in fits])
    return [Run(*pair) for pair in zip(fits, results, strict=True)]


def _log_runs(run_log: RunLog, experiment: str, runs: Sequence[Run]) -> None:
    for run in runs:
        log.info("%s: %s", experiment, run.report())
    run_log.record(
        experiment, dict(enumerate((run.log_values() for run in runs), new_run_id()))
    )


def build_param_grid(baseline: ModelSettings) -> list[ModelSettings]:
    """Return the baseline, followed by one variant for each lower value in ``CHEAPER_PARAMS``."""
    overrides = {
        name: value
        for name, value in CHEAPER_PARAMS.items()
        if value < getattr(baseline, name)
    }
    return [
        baseline,
        *(replace(baseline, **{name: value}) for name, value in overrides.items()),
    ]


def tune(
    comments: DataFrame,
    param_grid: Sequence[ModelSettings],
    model_store: ModelStore,
    run_log: RunLog,
) -> tuple[list[Run], Run]:
    """Fit, evaluate and log each configuration, and publish the one with the highest held-out AUC.

    Returns all runs in ``param_grid`` order, and the best run. Ties go to the first configuration.
    """
    train_df, test_df = splits.train_test_split(comments)
    fits = fit_each([(train_df, settings) for settings in param_grid])
    if not all(fits):
        raise NoTrainingRowsError
    trials = _evaluate_fits(fits, test_df)
    _log_runs(run_log, "tuning", trials)
    best_run = max(
        trials, key=lambda run: -1 if run.held_out.auc is None else run.held_out.auc
    )
    model_store.publish(best_run.fit.classifier)
    return trials, best_run


def cross_validate(
    comments: DataFrame,
    settings: ModelSettings,
    run_log: RunLog,
    output_dir: str,
    num_folds: int = 3,
) -> tuple[dict[int, Run], DataFrame]:
    """Run k-fold cross-validation, scoring each usable comment out of fold and logging each fold.

    Returns the run for each fold that had training rows, and the ``out_of_fold_scores`` table.
    """
    folds_df = splits.with_fold(labels.filter_usable(comments), num_folds)
    fits = fit_each(
        [
            (folds_df.filter(F.col("fold") != fold), settings)
            for fold in range(num_folds)
        ]
    )
    classifiers = {fold: fit.classifier for fold, fit in enumerate(fits) if fit}
    scores = storage.write_table(
        with_selected_model_score(folds_df, classifiers, "fold").select(
            "comment_id", "fold", "label", "score"
        ),
        storage.join_path(output_dir, "out_of_fold_scores"),
    )
    summary = evaluation.summarize_metrics(
        scores.filter(F.col("score").isNotNull()), ["fold"]
    )
    results = model_quality.collect_evaluations(
        evaluation.round_metrics_for_log(summary), "fold", num_folds
    )
    runs_by_fold = {
        fold: Run(fit, results[fold]) for fold, fit in enumerate(fits) if fit
    }
    _log_runs(run_log, "cross-validation", list(runs_by_fold.values()))
    return runs_by_fold, scores


def compare_training_sets(
    training_sets: Mapping[str, DataFrame],
    test_df: DataFrame,
    settings: ModelSettings,
    run_log: RunLog,
) -> dict[str, dict[str, float | None]]:
    """Fit on all usable rows of each set, evaluate on the same test set, and log the runs.

    Returns a report per training set, with only row counts if that set or the test set is empty.
    """
    test_df = labels.filter_usable(test_df)
    fits = fit_each(
        [(labels.filter_usable(df), settings) for df in training_sets.values()]
    )
    fits_by_name = {
        name: fit for name, fit in zip(training_sets, fits, strict=True) if fit
    }
    runs = _evaluate_fits(list(fits_by_name.values()), test_df)
    _log_runs(run_log, "training-set comparison", runs)

    n_test, n_toxic = test_df.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    row_counts = {"n_train": 0, "n_test": n_test, "n_test_toxic": n_toxic}
    reports = dict.fromkeys(training_sets, row_counts)
    for name, run in zip(fits_by_name, runs, strict=True):
        reports[name] = (
            run.report() if n_test else row_counts | {"n_train": run.fit.n_train}
        )
    return reports
