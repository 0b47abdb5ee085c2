"""Queries that fit models with the production settings: 20,000 features, 100 trees, depth 15."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.decisions import predicted_class
from tonewatch.jobs import end_to_end, experiments, preparation, schedule, training
from tonewatch.jobs.feedback import TrainingTable
from tonewatch.model import logistic
from tonewatch.model.classifier import with_scores
from tonewatch.model.training import fit
from tonewatch.operators import responses, splits
from tonewatch.plans import inputs
from tonewatch.sources import comment_csv, storage, tables
from tonewatch.sources.model_store import ModelStore

_SPLIT_SIZES_SCHEMA = "n_train bigint, n_test bigint"
_FLAGGED_COUNTS_SCHEMA = (
    "n_test_toxic bigint, true_positives bigint, false_positives bigint"
)


def train_and_publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and report split sizes, held-out metrics and the smoke test score."""
    run, smoke_result = training.train_and_publish(
        inputs.read_comments(spark, data_dir),
        inputs.load_default_settings(spark, data_dir),
        inputs.new_model_store(spark),
        inputs.new_run_log(spark),
        storage.scratch_path(spark, "training"),
    )
    schema = (
        f"{_SPLIT_SIZES_SCHEMA}, {_FLAGGED_COUNTS_SCHEMA}, f1_score double, precision double, recall double, auc double, "
        "smoke_probability double, smoke_label int"
    )
    return storage.create_local_dataframe(
        spark, [run.report() | smoke_result._asdict()], schema
    )


def train_and_list_toxic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return the held-out comments it predicts to be toxic."""
    _, _, predicted_toxic = training.train_and_list_toxic(
        inputs.read_comments(spark, data_dir),
        inputs.load_default_settings(spark, data_dir),
        inputs.new_model_store(spark),
    )
    return predicted_toxic


def retrain_on_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger scheduled retraining three times and return the completed runs.

    The job is triggered a day before the latest comment, then twice at that comment's timestamp.
    The second trigger does not backfill missed intervals, and the third is a no-op.
    """
    comments = inputs.read_comments(spark, data_dir)
    settings = inputs.load_default_settings(spark, data_dir)
    model_store = inputs.new_model_store(spark)
    run_log = inputs.new_run_log(spark)
    trainer = schedule.table_trainer(lambda: comments, settings)
    if span := storage.get_time_span(comments, "added_at"):
        for trigger_time in (span.last - timedelta(days=1), span.last, span.last):
            schedule.retrain_at_mark(trainer, model_store, run_log, trigger_time)
    completed_runs = schedule.finished_marks(model_store, run_log)
    return completed_runs.select(
        "mark", "n_train", "n_test", "f1_score", "auc", "is_published"
    )


def retrain_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger six-hourly retraining on CSV uploads three times and return the completed runs.

    Each run uses the uploads received so far. The first trigger is a day before the latest upload.
    The second is six hours after that upload, so its cutoff covers every file. The third repeats
    the second and is a no-op.
    """
    uploads = tables.read_table(spark, data_dir, "comment_files", spread=True)
    model_store = inputs.new_model_store(spark)
    run_log = inputs.new_run_log(spark)
    trainer = schedule.csv_trainer(
        partial(comment_csv.stored_before, uploads),
        inputs.load_default_settings(spark, data_dir),
        storage.scratch_path(spark, "datasets"),
    )
    if span := storage.get_time_span(uploads, "uploaded_at"):
        after_last_upload = span.last + schedule.RETRAIN_PERIOD
        for trigger_time in (
            span.last - timedelta(days=1),
            after_last_upload,
            after_last_upload,
        ):
            schedule.retrain_at_mark(trainer, model_store, run_log, trigger_time)
    return schedule.finished_marks(model_store, run_log)


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the training split and return its nodes for inspection or external scoring."""
    train_df, _ = splits.train_test_split(inputs.read_comments(spark, data_dir))
    fitted = fit(train_df, inputs.load_default_settings(spark, data_dir))
    return spark.createDataFrame(fitted.classifier.forest.to_nodes())


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with both a fitted model and its saved and reloaded copy."""
    train_df, test_df = splits.train_test_split(inputs.read_comments(spark, data_dir))
    classifier = fit(train_df, inputs.load_default_settings(spark, data_dir)).classifier
    model_store = inputs.new_model_store(spark)
    model_store.save(classifier)
    classifiers = {
        "hate_probability": classifier,
        "reloaded_probability": model_store.load(),
    }
    prediction = predicted_class(F.col("hate_probability")).alias("prediction")
    return with_scores(test_df, classifiers).select(
        "comment_id", "label", *classifiers, prediction
    )


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable comment's out-of-fold score from three-fold cross-validation."""
    _, scores = experiments.cross_validate(
        inputs.read_comments(spark, data_dir),
        inputs.load_default_settings(spark, data_dir),
        inputs.new_run_log(spark),
        storage.scratch_path(spark, "cross-validation"),
    )
    return scores.withColumnRenamed("score", "hate_probability")


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out metrics for the default settings and a cheaper value per hyperparameter."""
    grid = experiments.build_param_grid(inputs.load_default_settings(spark, data_dir))
    model_store = inputs.new_model_store(spark)
    run_log = inputs.new_run_log(spark)
    trials, best = experiments.tune(
        inputs.read_comments(spark, data_dir), grid, model_store, run_log
    )
    schema = (
        f"num_features int, num_trees int, max_depth int, {_SPLIT_SIZES_SCHEMA}, f1_score double, auc double, "
        "is_best boolean"
    )
    reports = (run.report() | {"is_best": run is best} for run in trials)
    return storage.create_local_dataframe(spark, reports, schema)


def compare_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models fitted on the small and large training sets, using the same test set."""
    records = inputs.read_upload_records(spark, data_dir)
    assigned_records = preparation.assign_datasets(
        records, storage.scratch_path(spark, "datasets")
    ).members

    def get_dataset(name: str) -> DataFrame:
        return comment_csv.as_comments(
            assigned_records.filter(F.col("dataset") == name)
        )

    reports = experiments.compare_training_sets(
        {name: get_dataset(name) for name in ("train_1", "train_2")},
        get_dataset("test"),
        inputs.load_default_settings(spark, data_dir),
        inputs.new_run_log(spark),
    )
    return storage.create_local_dataframe(
        spark,
        (report | {"dataset": name} for name, report in reports.items()),
        f"dataset string, {_SPLIT_SIZES_SCHEMA}, {_FLAGGED_COUNTS_SCHEMA}, f1_score double, auc double",
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with moderator verdicts and report if the candidate beats the latest saved model."""
    training_table = TrainingTable(spark, storage.scratch_path(spark, "training-table"))
    training_table.set_dataset(inputs.read_comments(spark, data_dir))
    training_table.apply(
        tables.read_table(spark, data_dir, "moderator_verdicts"),
        tables.read_table(spark, data_dir, "predict_requests"),
    )
    # The data directory is treated as read-only, so copy its latest model to a new store.
    model_store = inputs.new_model_store(spark)
    model_store.publish(ModelStore(spark, data_dir).load())
    settings = inputs.load_default_settings(spark, data_dir)
    run_log = inputs.new_run_log(spark)
    promotion = training.retrain_and_promote(
        training_table.as_comments(), settings, model_store, run_log
    )
    schema = f"{_SPLIT_SIZES_SCHEMA}, current_auc double, candidate_auc double, promoted boolean"
    return storage.create_local_dataframe(spark, [promotion._asdict()], schema)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logistic regression's objective and held-out AUC on the forest's features and split."""
    train_test_dfs = splits.train_test_split(inputs.read_comments(spark, data_dir))
    baseline = logistic.fit_baseline(
        *train_test_dfs, inputs.load_default_settings(spark, data_dir)
    )
    rows = [baseline._asdict()] if baseline else []
    return storage.create_local_dataframe(
        spark, rows, f"{_SPLIT_SIZES_SCHEMA}, objective double, auc double"
    )


def csv_to_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the raw CSV uploads and return its response to each request."""
    responses_df = end_to_end.csv_to_responses(
        inputs.read_upload_records(spark, data_dir),
        inputs.read_requests(spark, data_dir),
        inputs.load_default_settings(spark, data_dir),
        storage.scratch_path(spark, "csv-to-responses"),
    )
    return responses_df.select(responses.RESPONSE_COLUMNS)


def score_unlabelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled documents, then score the held-out and unlabelled documents."""
    return end_to_end.label_corpus(
        tables.read_table(spark, data_dir, "documents", spread=True),
        tables.read_table(spark, data_dir, "labels"),
        inputs.load_default_settings(spark, data_dir),
        storage.scratch_path(spark, "corpus"),
    )
