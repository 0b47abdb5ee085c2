"""Batch commands over stored data. Each command's return value is printed as its report."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tonewatch.jobs import (
    end_to_end,
    experiments,
    preparation,
    schedule,
    scoring,
    training,
)
from tonewatch.jobs.feedback import TrainingTable
from tonewatch.model import mllib_pipeline
from tonewatch.model.settings import ModelSettings
from tonewatch.operators import labels, model_quality, responses, traffic
from tonewatch.operators.datasets import SplitBoundaries
from tonewatch.plans import catalog
from tonewatch.sources import comment_csv, storage, tables
from tonewatch.sources.model_store import ModelStore
from tonewatch.sources.run_log import RunLog


def _read_requests(spark: SparkSession, path: str) -> DataFrame:
    tables.require_columns(spark, path, "request_id", "body")
    return tables.read_parquet(spark, path, "predict_requests", spread=True)


def _count_by_status(df: DataFrame) -> dict[str, int]:
    return dict(sorted(df.groupBy("status").count().collect()))


def ingest_csv(spark: SparkSession, csv: str, output: str) -> dict:
    """Ingest CSV files into a typed table and quarantine invalid records."""
    return _count_by_status(
        preparation.ingest_records(comment_csv.read_records(spark, csv), output)
    )


def validate(spark: SparkSession, data: str, output: str) -> dict:
    """Write valid labelled comments to a clean table and quarantine the rest."""
    return _count_by_status(
        preparation.validate_comments(tables.read_labelled(spark, data), output)
    )


def export_csv(spark: SparkSession, data: str, output: str) -> dict:
    """Export labelled comments as CSV compatible with other tools."""
    return {
        "n_records": preparation.export_csv(
            tables.read_labelled(spark, data), output
        ).count()
    }


def build_datasets(
    spark: SparkSession,
    csv: str,
    output: str,
    test_end: int = SplitBoundaries.test_end,
    train_end: int = SplitBoundaries.train_end,
) -> dict:
    """Split CSV records into a balanced test set and two nested training sets."""
    records_df = comment_csv.read_records(spark, csv)
    datasets = preparation.build_datasets(
        records_df, output, SplitBoundaries(test_end, train_end)
    )
    return {"label_counts": datasets.label_counts}


def train(
    spark: SparkSession,
    data: str,
    models: ModelStore,
    runs: RunLog,
    settings: ModelSettings,
    data_format: str = "parquet",
    experiment: str = "training",
    output: str | None = None,
) -> dict:
    """Fit, evaluate, log and publish a model, then smoke-test it on one comment.

    Rows unusable for training are quarantined in the output directory (default: the model store).
    """
    comments_df = tables.read_labelled(spark, data, data_format)
    output = output or models.path
    run, smoke_result = training.train_and_publish(
        comments_df, settings, models, runs, output, experiment
    )
    return run.report() | smoke_result._asdict()


def explore(
    spark: SparkSession,
    data: str,
    models: ModelStore,
    output: str,
    settings: ModelSettings,
    data_format: str = "parquet",
) -> dict:
    """Train a model, save it to a new store and list the held-out comments predicted toxic."""
    comments_df = tables.read_labelled(spark, data, data_format)
    run, smoke_result, toxic_df = training.train_and_list_toxic(
        comments_df, settings, models
    )
    storage.write_table(toxic_df, storage.join_path(output, "predicted_toxic"))
    return run.report() | smoke_result._asdict()


def retrain(
    spark: SparkSession,
    data: str,
    models: ModelStore,
    runs: RunLog,
    settings: ModelSettings,
    data_format: str = "parquet",
    clock: datetime | None = None,
) -> dict | None:
    """Retrain and publish for the latest six-hour cutoff, unless already done.

    Only rows whose added_at (the file timestamp for CSV) is before the cutoff are used.
    """
    read_comments = partial(
        tables.read_labelled, spark, data, data_format, schedule.COLUMNS
    )
    trainer = schedule.table_trainer(read_comments, settings)
    run = schedule.retrain_at_mark(trainer, models, runs, clock or datetime.now(UTC))
    return run.report() if run else None


def retrain_from_csv(
    spark: SparkSession,
    csv: str,
    models: ModelStore,
    runs: RunLog,
    output: str,
    settings: ModelSettings,
    clock: datetime | None = None,
) -> dict | None:
    """Build train_1 from raw CSV files written before the latest six-hour cutoff, and retrain."""
    trainer = schedule.csv_trainer(
        partial(comment_csv.read_files, spark, csv), settings, output
    )
    run = schedule.retrain_at_mark(trainer, models, runs, clock or datetime.now(UTC))
    return run.report() if run else None


def merge_verdicts(
    spark: SparkSession, data: str, requests: str, verdicts: str, output: str
) -> dict:
    """Merge labelled comments and moderator-reviewed requests into a training table."""
    table = TrainingTable(spark, output)
    table.set_dataset(tables.read_labelled(spark, data))
    verdicts_df = tables.read_parquet(spark, verdicts, "moderator_verdicts")
    table.apply(verdicts_df, tables.read_parquet(spark, requests, "predict_requests"))
    return {
        "n_examples": table.read().count(),
        "n_ignored": table.ignored_verdicts().count(),
    }


def promote(
    spark: SparkSession,
    examples: str,
    models: ModelStore,
    runs: RunLog,
    settings: ModelSettings,
) -> dict:
    """Retrain on a training table and publish the model only if it outperforms the current one."""
    comments_df = TrainingTable(spark, examples).as_comments()
    return training.retrain_and_promote(comments_df, settings, models, runs)._asdict()


def tune(
    spark: SparkSession,
    data: str,
    models: ModelStore,
    runs: RunLog,
    settings: ModelSettings,
    data_format: str = "parquet",
) -> dict:
    """Try a lower-cost value for each hyperparameter and publish the best model."""
    comments_df = tables.read_labelled(spark, data, data_format)
    param_grid = experiments.build_param_grid(settings)
    trials, best_run = experiments.tune(comments_df, param_grid, models, runs)
    return {
        "trials": [run.report() for run in trials],
        "best": best_run.fit.settings.parameters(),
    }


def cross_validate(
    spark: SparkSession,
    data: str,
    runs: RunLog,
    output: str,
    settings: ModelSettings,
    data_format: str = "parquet",
    folds: int = 3,
) -> dict:
    """Compute an out-of-fold score for every labelled comment."""
    comments_df = tables.read_labelled(spark, data, data_format)
    runs_by_fold, _ = experiments.cross_validate(
        comments_df, settings, runs, output, folds
    )
    return {fold: run.report() for fold, run in runs_by_fold.items()}


def evaluate(
    spark: SparkSession, data: str, models: ModelStore, data_format: str = "parquet"
) -> dict:
    """Evaluate the published model on labelled comments, such as the test set."""
    comments_df = labels.filter_usable(tables.read_labelled(spark, data, data_format))
    [metrics] = model_quality.evaluate(comments_df, [models.load()])
    return metrics._asdict()


def predict(spark: SparkSession, models: ModelStore, text: Sequence[str]) -> list[dict]:
    """Classify the comments given on the command line."""
    predictions_df = responses.predict(
        responses.comments_from_list(spark, text), models.load()
    )
    return predictions_df.orderBy("comment_id").drop("comment_id").toArrow().to_pylist()


def predict_table(
    spark: SparkSession, data: str, models: ModelStore, output: str
) -> None:
    """Classify a Parquet table of comments. Labels are not required."""
    comments_df = tables.read_labelled(spark, data, needed=["content"])
    predictions_df = responses.predict(comments_df, models.load())
    storage.write_table(predictions_df, storage.join_path(output, "predictions"))


def score(spark: SparkSession, requests: str, models: ModelStore, output: str) -> dict:
    """Score every stored request with the published model."""
    return _count_by_status(
        scoring.score_requests(_read_requests(spark, requests), models, output)
    )


def rescore(
    spark: SparkSession, requests: str, models: ModelStore, output: str
) -> None:
    """Update the stored responses using the published model."""
    scoring.rescore(_read_requests(spark, requests), models, output)


def block_list(
    spark: SparkSession,
    requests: str,
    models: ModelStore,
    output: str,
    min_toxic: int = traffic.MIN_TOXIC_REQUESTS,
    min_share: float = traffic.MIN_TOXIC_SHARE,
) -> dict:
    """Write a block list of users who repeatedly post toxic comments."""
    requests_df = _read_requests(spark, requests)
    blocked_df = scoring.write_block_list(
        requests_df, models, output, min_toxic, min_share
    )
    return {"n_users": blocked_df.count()}


def csv_to_responses(
    spark: SparkSession,
    csv: str,
    requests: str,
    output: str,
    settings: ModelSettings,
    test_end: int = SplitBoundaries.test_end,
    train_end: int = SplitBoundaries.train_end,
) -> dict:
    """Build datasets from CSV files, train on the first training set and score all requests."""
    records_df = comment_csv.read_records(spark, csv)
    requests_df = _read_requests(spark, requests)
    boundaries = SplitBoundaries(test_end, train_end)
    return _count_by_status(
        end_to_end.csv_to_responses(
            records_df, requests_df, settings, output, boundaries
        )
    )


def import_pipeline(spark: SparkSession, pipeline: str, models: ModelStore) -> dict:
    """Import and publish a fitted MLlib pipeline whose stages match the classifier's."""
    classifier = mllib_pipeline.to_classifier(spark, PipelineModel.load(pipeline))
    return {"model_id": models.publish(classifier)}


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query, and write its result to a new directory or show its first rows."""
    result_df = catalog.get_all_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)
