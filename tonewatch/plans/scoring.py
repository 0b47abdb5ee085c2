"""Queries that apply or inspect the published models in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.jobs import scoring
from tonewatch.operators import bias, explanations, model_quality, responses
from tonewatch.plans import inputs
from tonewatch.sources import storage
from tonewatch.sources.model_store import ModelStore

FOREST_SIZES = (1, 5, 10, 20, 50, 100)


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's decoded text, or the reason its body was rejected."""
    requests = inputs.read_requests(spark, data_dir)
    validated = scoring.validate_requests(
        requests, storage.scratch_path(spark, "requests")
    )
    return validated.select("request_id", "user_id", "status", "content")


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests with the latest model and return the responses."""
    requests = inputs.read_requests(spark, data_dir)
    model_store = ModelStore(spark, data_dir)
    scored = scoring.score_requests(
        requests, model_store, storage.scratch_path(spark, "scoring")
    )
    return scored.select(responses.RESPONSE_COLUMNS)


def predict_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's predicted class, probabilities and display label per comment."""
    return responses.predict(
        inputs.read_comments(spark, data_dir), ModelStore(spark, data_dir).load()
    )


def rescore_after_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the previous model's responses with the latest model's and return the table."""
    requests = inputs.read_requests(spark, data_dir)
    model_store = ModelStore(spark, data_dir)
    output_path = storage.scratch_path(spark, "rescoring")
    versions = model_store.versions()
    if len(versions) > 1:
        previous, latest = versions[-2:]
        earlier_requests = requests.filter(
            F.col("received_at") < F.lit(latest.saved_at)
        )
        scoring.rescore(earlier_requests, model_store, output_path, previous.model_id)
    return scoring.rescore(requests, model_store, output_path)


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1, precision, recall and AUC for every saved model on the labelled comments."""
    comments = inputs.read_usable_comments(spark, data_dir)
    summary = model_quality.summarize_published(comments, ModelStore(spark, data_dir))
    return summary.select(
        "model_id", "n_comments", "f1_score", "precision", "recall", "auc"
    )


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest model with increasing numbers of trees."""
    classifier = ModelStore(spark, data_dir).load()
    comments = inputs.read_usable_comments(spark, data_dir)
    return model_quality.quality_by_forest_size(comments, classifier, FOREST_SIZES)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's feature importances, with the most frequent word in each slot."""
    model_store = ModelStore(spark, data_dir)
    classifier = model_store.load()
    return explanations.with_top_word(
        explanations.slot_importance(model_store.trees(classifier.model_id)),
        inputs.read_comments(spark, data_dir),
        classifier.stop_words,
        classifier.num_features,
    )


def explain_toxic_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three terms that contribute most to each flagged request's toxicity score."""
    classifier = ModelStore(spark, data_dir).load()
    return explanations.explain_flagged_requests(
        inputs.read_requests(spark, data_dir), classifier
    )


def audit_word_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's bias metrics for each word in at least ten labelled comments."""
    classifier = ModelStore(spark, data_dir).load()
    return bias.compute_word_bias(
        inputs.read_usable_comments(spark, data_dir), classifier
    )
