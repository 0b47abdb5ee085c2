"""Queries for inspecting each feature extraction step and the underlying vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions import text
from tonewatch.operators import features, splits, vocabulary
from tonewatch.plans import inputs
from tonewatch.sources.tables import read_stop_words

# Feature vector sizes compared in the hash collision report.
CANDIDATE_SIZES = (5_000, 20_000, 65_536, 262_144)


def tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's lowercase tokens and token count."""
    tokens = text.tokenize("content").alias("tokens")
    tokenized = inputs.read_comments(spark, data_dir).select("comment_id", tokens)
    return tokenized.withColumn("n_tokens", F.array_size("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's remaining terms and the number of stop words removed."""
    terms = text.remove_tokens("tokens", read_stop_words(spark, data_dir))
    n_removed = F.col("n_tokens") - F.array_size("terms")
    filtered = tokenize_comments(spark, data_dir).withColumn("terms", terms)
    return filtered.select("comment_id", "terms", n_removed.alias("n_removed"))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sparse vector of hashed term counts for each comment with non-null content."""
    comments = inputs.read_comments(spark, data_dir).filter(
        F.col("content").isNotNull()
    )
    term_counts = features.with_term_counts(comments, read_stop_words(spark, data_dir))
    return term_counts.select("comment_id", "slots", "counts")


def _term_counts_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split_comments = splits.by_text(inputs.read_usable_comments(spark, data_dir))
    return features.with_term_counts(split_comments, read_stop_words(spark, data_dir))


def slot_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of every hash slot on the training split."""
    return features.slot_weights(
        _term_counts_with_split(spark, data_dir).filter("side = 'train'")
    )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for training and held-out comments, with IDF fitted on the training split."""
    term_counts = _term_counts_with_split(spark, data_dir)
    weights = features.slot_weights(term_counts.filter("side = 'train'"))
    return features.tfidf_entries(term_counts, weights).select(
        "comment_id", "slot", "side", "weight"
    )


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unhashed vocabulary with each word's count, document frequency and IDF."""
    comments = inputs.read_usable_comments(spark, data_dir)
    return vocabulary.word_weights(comments, read_stop_words(spark, data_dir))


def top_words_per_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three words per comment by TF-IDF weight."""
    comments = inputs.read_usable_comments(spark, data_dir)
    return vocabulary.top_tfidf_words(comments, read_stop_words(spark, data_dir))


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hash collisions at several vector sizes to help choose the number of features."""
    comments = inputs.read_usable_comments(spark, data_dir)
    return vocabulary.count_hash_collisions(
        comments, read_stop_words(spark, data_dir), CANDIDATE_SIZES
    )


def class_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize token counts per class to show how much text remains after preprocessing."""
    comments = inputs.read_usable_comments(spark, data_dir)
    return vocabulary.token_profile(comments, read_stop_words(spark, data_dir))


def class_separating_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most discriminative words by Gini gain, the forest's split criterion."""
    comments = inputs.read_usable_comments(spark, data_dir)
    return vocabulary.top_words_by_gini_gain(comments, read_stop_words(spark, data_dir))
