"""End-to-end pipelines from raw labelled data to scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.jobs import preparation, scoring, training
from tonewatch.model.settings import ModelSettings
from tonewatch.model.training import fit
from tonewatch.operators import datasets, labels, responses, splits
from tonewatch.sources import comment_csv, storage, tables
from tonewatch.sources.model_store import ModelStore
from tonewatch.sources.run_log import RunLog


def csv_to_responses(
    records: DataFrame,
    requests: DataFrame,
    settings: ModelSettings,
    output_dir: str,
    boundaries: datasets.SplitBoundaries | None = None,
) -> DataFrame:
    """Build datasets, train on the saved ``train_1``, and score requests with the reloaded model.

    Writes ``datasets``, ``model``, ``run_log`` and ``responses`` under ``output_dir``. The job is
    idempotent and safe to restart: the same input yields one run, one model and one of each table.
    """
    spark = records.sparkSession
    datasets_path = storage.join_path(output_dir, "datasets")
    model_store = ModelStore(spark, storage.join_path(output_dir, "model"))
    run_log = RunLog(spark, storage.join_path(output_dir, "run_log"))

    members = preparation.build_datasets(records, datasets_path, boundaries).members
    train_1 = members.filter(F.col("dataset") == "train_1")
    comments = tables.read_labelled(
        spark, storage.join_path(datasets_path, "train_1"), "csv"
    )
    input_id = training.identify_input(comment_csv.as_comments(train_1), settings)
    training.train_and_publish(
        comments, settings, model_store, run_log, output_dir, input_id=input_id
    )
    return scoring.score_requests(requests, model_store, output_dir)


def label_corpus(
    documents: DataFrame,
    known_labels: DataFrame,
    settings: ModelSettings,
    output_dir: str,
) -> DataFrame:
    """Train on documents with a known ``toxic`` label and score all those not used in training.

    Writes ``model`` and ``scores`` under ``output_dir``. The ``side`` column distinguishes held-out
    rows (``test``) from ``unlabelled`` ones. Documents are scored before the join with the labels,
    so the text is not shuffled.
    """
    train_df, _ = splits.train_test_split(
        labels.documents_as_comments(documents, known_labels)
    )
    classifier = fit(train_df, settings).classifier
    ModelStore(documents.sparkSession, storage.join_path(output_dir, "model")).publish(
        classifier
    )

    texts = splits.by_text(documents.select("doc_id", F.col("text").alias("content")))
    predictions = responses.with_predictions(texts.drop("bucket"), classifier).drop(
        "content"
    )
    valid_labels = known_labels.filter(F.col("toxic").isin(0, 1)).select(
        "doc_id", "toxic"
    )
    is_usable = F.col("toxic").isNotNull() & F.col("label").isNotNull()
    split = F.when(is_usable, F.col("side")).otherwise("unlabelled")
    scores = (
        predictions.join(valid_labels, "doc_id", "left")
        .withColumn("side", split)
        .drop("toxic")
    )
    return storage.write_table(
        scores.filter("side != 'train'"), storage.join_path(output_dir, "scores")
    )
