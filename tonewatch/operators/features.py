"""Hashed term counts and their TF-IDF weights."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions import text as texts
from tonewatch.functions.metrics import inverse_document_frequency
from tonewatch.model.settings import NUM_FEATURES
from tonewatch.sources import storage

# Sentinel slot added to every document, so the same aggregation also yields the document count.
DOC_COUNT_SLOT = -1


def with_term_vector(
    df: DataFrame,
    stop_words: Sequence[str],
    num_features: int = NUM_FEATURES,
    text_col: str = "content",
) -> DataFrame:
    """Add ``term_vector``, an MLlib vector of term counts by slot; null text gives a zero vector.

    SQL's ``hash`` cannot replace ``HashingTF``: it handles a string's trailing bytes differently.
    """
    terms = F.coalesce(texts.extract_terms(text_col, stop_words), F.array())
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="term_vector", numFeatures=num_features
    )
    return hashing_tf.transform(df.withColumn("_terms", terms)).drop("_terms")


def with_term_counts(
    df: DataFrame,
    stop_words: Sequence[str],
    num_features: int = NUM_FEATURES,
    text_col: str = "content",
) -> DataFrame:
    """Add a text's distinct hashed term ``slots``, in ascending order, and their ``counts``."""
    vector = F.unwrap_udt("term_vector")
    return (
        with_term_vector(df, stop_words, num_features, text_col)
        .withColumns(
            {"slots": vector["indices"], "counts": vector["values"].cast("array<int>")}
        )
        .drop("term_vector")
    )


def with_slot(
    df: DataFrame, term_col: str, num_features: int = NUM_FEATURES, name: str = "slot"
) -> DataFrame:
    """Add the slot (feature index) that the single term in ``term_col`` hashes to."""
    hashing_tf = HashingTF(
        inputCol="_term", outputCol="_vector", numFeatures=num_features
    )
    hashed = hashing_tf.transform(df.withColumn("_term", F.array(term_col)))
    return hashed.withColumn(name, F.unwrap_udt("_vector")["indices"][0]).drop(
        "_term", "_vector"
    )


def slot_frequencies(term_counts: DataFrame, *by: str) -> DataFrame:
    """Compute ``doc_freq`` for each used ``slot`` and ``DOC_COUNT_SLOT``. Supports streaming."""
    slots = F.explode(F.array_append("slots", DOC_COUNT_SLOT)).alias("slot")
    return (
        term_counts.select(*by, slots)
        .groupBy(*by, "slot")
        .agg(F.count("*").alias("doc_freq"))
    )


def with_idf(frequencies: DataFrame) -> DataFrame:
    """Add ``idf`` to materialized ``slot_frequencies`` and drop the ``DOC_COUNT_SLOT`` row."""
    is_total = F.col("slot") == DOC_COUNT_SLOT
    total = frequencies.filter(is_total).first()
    idf = inverse_document_frequency(
        F.col("doc_freq"), F.lit(total.doc_freq if total else 0)
    )
    return frequencies.filter(~is_total).withColumn("idf", idf)


def slot_weights(term_counts: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Compute ``doc_freq`` and ``idf`` for all slots, including unused ones, in a single pass."""
    all_slots = term_counts.sparkSession.range(num_features).select(
        F.col("id").cast("int").alias("slot"), F.lit(0).alias("doc_freq")
    )
    frequencies = slot_frequencies(term_counts).unionByName(all_slots)
    frequencies = frequencies.groupBy("slot").agg(F.sum("doc_freq").alias("doc_freq"))
    return with_idf(storage.materialize(frequencies, "slot-frequencies"))


def fit_idfs(
    term_counts: DataFrame, n_stages: int, num_features: int
) -> tuple[np.ndarray, list[int]]:
    """Return the IDF weights and document count for each n, over documents with ``stage`` <= n."""
    stage_freq = np.zeros((n_stages, num_features + 1), dtype=np.int64)
    freqs = storage.collect_bounded(
        slot_frequencies(term_counts, "stage"), stage_freq.size, "slots"
    )
    stage_freq[freqs["stage"].to_numpy(), freqs["slot"].to_numpy()] = freqs[
        "doc_freq"
    ].to_numpy()
    doc_freq = stage_freq.cumsum(axis=0)
    n_documents = doc_freq[:, DOC_COUNT_SLOT]
    idfs = np.log((n_documents[:, None] + 1) / (doc_freq[:, :num_features] + 1))
    return idfs, n_documents.tolist()


def tfidf_entries(term_counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per document and ``slot`` with its TF-IDF ``weight`` (count times IDF).

    ``weights`` comes from ``slot_weights``: a materialized table with one row per slot, which Spark
    broadcasts after checking its size.
    """
    entries = F.inline_outer(F.arrays_zip("slots", "counts")).alias("slot", "n")
    joined_df = term_counts.select("*", entries).join(
        weights.select("slot", "idf"), "slot"
    )
    return joined_df.withColumn("weight", F.col("n") * F.col("idf")).drop(
        "slots", "counts", "n", "idf"
    )
