"""Queries that evaluate past training runs from their held-out scores."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.operators import calibration, evaluation, run_history
from tonewatch.plans import inputs
from tonewatch.sources.tables import read_table

BY_RUN = ("run_id",)
PRECISION_TARGETS = (80, 90, 95, 99)
QUANTILE_PERCENTS = (5, 25, 50, 75, 95)


def log_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the metrics and parameters of every scored run and return the run log."""
    run_log = inputs.new_run_log(spark)
    scores = inputs.read_run_scores(spark, data_dir)
    run_log.append(
        run_history.build_log_entries(
            scores, read_table(spark, data_dir, "training_runs")
        )
    )
    return run_log.read()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's comments by true and predicted class."""
    return evaluation.confusion_matrix(inputs.read_run_scores(spark, data_dir), BY_RUN)


def class_and_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall and F1, per class and weighted by support."""
    return evaluation.class_metrics(inputs.read_run_scores(spark, data_dir), BY_RUN)


def auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact area under the ROC curve."""
    summary = evaluation.summarize_metrics(
        inputs.read_run_scores(spark, data_dir), BY_RUN
    )
    return summary.select("run_id", "n_toxic", "n_normal", "auc")


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's AUC from a ROC curve downsampled to 1,000 points."""
    return evaluation.binned_auc(inputs.read_run_scores(spark, data_dir), BY_RUN)


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each run's AUC, to separate real changes from noise."""
    return evaluation.auc_interval(inputs.read_run_scores(spark, data_dir), BY_RUN)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC and precision-recall curves."""
    return evaluation.roc_curve(inputs.read_run_scores(spark, data_dir), BY_RUN)


def threshold_for_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest threshold that meets each precision target, per run."""
    scores = inputs.read_run_scores(spark, data_dir)
    return evaluation.thresholds_for_precision(scores, BY_RUN, PRECISION_TARGETS)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles per run and true class."""
    return evaluation.score_quantiles(
        inputs.read_run_scores(spark, data_dir), BY_RUN, QUANTILE_PERCENTS
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with the observed toxic rate, per run and score bin."""
    return calibration.compute_reliability_bins(
        inputs.read_run_scores(spark, data_dir), BY_RUN
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling for each run to map its scores to calibrated probabilities."""
    return calibration.fit_platt_scaling(
        inputs.read_run_scores(spark, data_dir), BY_RUN
    )


def decision_rule_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the model and service decision rules to every score and flag disagreements."""
    return run_history.compare_decision_rules(
        read_table(spark, data_dir, "past_scores")
    )


def compare_consecutive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's corrected and regressed predictions relative to the previous run."""
    runs = read_table(spark, data_dir, "training_runs")
    return run_history.compare_runs(inputs.read_run_scores(spark, data_dir), runs)


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 20 false positives and false negatives by confidence, with text."""
    comments = read_table(spark, data_dir, "labelled_comments")
    return run_history.worst_errors(inputs.read_run_scores(spark, data_dir), comments)
