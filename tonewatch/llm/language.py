"""Identifies languages with multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text, pre-aggregating within each task. The model is a
single log-probability matrix of bounded size. It is broadcast, and scoring multiplies each batch's
sparse counts by it, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm import batches, frames
from tonewatch.sources import storage

UNDETERMINED = "und"

# Each language adds one megabyte to the matrix.
MAX_LANGUAGES = 256

_BITS = 18
BUCKETS = 1 << _BITS
NGRAM_LENGTHS = range(1, 5)

# Prior odds of an unknown language, modelled as a uniform distribution over n-grams. Without this
# background class, such a text would be assigned the closest known language with full confidence.
UNKNOWN_ODDS = 0.01


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return each n-gram's row and hash bucket. Texts are space-padded to mark word boundaries."""
    padded = [f" {text} " for text in batches.to_python_strings(pc.utf8_lower(texts))]
    return batches.char_ngrams(padded, NGRAM_LENGTHS, _BITS)


def _log_likelihoods(texts: pa.Array, log_probabilities: np.ndarray) -> np.ndarray:
    """Multiply the sparse n-gram counts of the texts by the bucket-by-language matrix."""
    totals = np.zeros((len(texts), log_probabilities.shape[1]))
    for chunk in batches.chunk_slices(texts):
        for row, bucket in _hash_ngrams(texts[chunk]):
            keys = np.sort(row << _BITS | bucket)
            bounds = batches.run_bounds(keys)
            unique_keys = keys[bounds[:-1]]
            counts = np.diff(bounds)
            terms = (
                log_probabilities.take(unique_keys & (BUCKETS - 1), axis=0).T * counts
            )
            starts = batches.run_bounds(unique_keys >> _BITS)[:-1]
            totals[chunk][unique_keys[starts] >> _BITS] += np.add.reduceat(
                terms, starts, axis=1
            ).T
    return totals


def _unknown_log_odds(texts: pa.Array) -> np.ndarray:
    padded_length = pc.utf8_length(texts).to_numpy().astype(np.int64) + 2
    n_ngrams = sum((padded_length - length + 1).clip(0) for length in NGRAM_LENGTHS)
    return np.log(UNKNOWN_ODDS) - n_ngrams * np.log(BUCKETS)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Sorted languages, their log-priors and a bucket-by-language log-probability matrix."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, text: Column | str = "text") -> Column:
        """Predict the language of the full text as a struct of ``lang_pred`` and ``score``.

        The score is the posterior probability, which is near 0 for a text that resembles no known
        language. Ties resolve to the first language. A text that is null or has no letters gets
        ``und`` and 0, as does every text if the model has no languages.
        """
        labels = np.array([*self.languages, UNDETERMINED], object)
        broadcast_model = SparkContext.getOrCreate().broadcast(
            (self.log_priors, self.log_probabilities)
        )

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def identify_language(texts: pa.Array) -> pa.Array:
            log_priors, log_probabilities = broadcast_model.value
            best = np.full(len(texts), -1)
            score = np.zeros(len(texts))
            if len(log_priors):
                has_letter = _has_letter(texts)
                log_joint = (log_priors + _log_likelihoods(texts, log_probabilities))[
                    has_letter
                ]
                best[has_letter] = log_joint.argmax(axis=1)
                with_unknown = np.column_stack(
                    [log_joint, _unknown_log_odds(texts)[has_letter]]
                )
                score[has_letter] = np.exp(
                    log_joint.max(axis=1) - np.logaddexp.reduce(with_unknown, axis=1)
                )
            columns = [pa.array(labels[best], pa.string()), pa.array(score)]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return identify_language(frames.sanitize_text(text))

    def keep_identified(
        self,
        documents: DataFrame,
        min_score: float = 0.65,
        wanted: tuple[str, ...] | None = None,
    ) -> DataFrame:
        """Filter to documents in a ``wanted`` language with a score of at least ``min_score``.

        ``wanted`` defaults to every language in the model. All columns are preserved.
        """
        prediction = self.identify()
        is_wanted = prediction.lang_pred.isin(
            *(self.languages if wanted is None else wanted)
        )
        return documents.filter(is_wanted & (prediction.score >= min_score))


def _count_ngrams(labelled: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count one partition's n-grams by language and bucket, skipping texts with no letters."""
    counts: dict[int, np.ndarray] = {}
    for batch in labelled:
        lang_ids = batch["language"].to_numpy()
        has_letter = _has_letter(batch["text"])
        for lang_id in np.unique(lang_ids).tolist():
            texts = batch["text"].filter(has_letter & (lang_ids == lang_id))
            bucket_counts = counts.setdefault(lang_id, np.zeros(BUCKETS, np.int64))
            for chunk in batches.chunk_slices(texts):
                for _, bucket in _hash_ngrams(texts[chunk]):
                    np.add.at(bucket_counts, bucket.astype(np.intp), 1)
    for lang_id, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {"cell": lang_id * BUCKETS + nonzero, "count": bucket_counts[nonzero]}
        )


def fit(labelled: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit the model on the ``text`` and ``lang`` of all rows, adding ``smoothing`` to every count.

    Rows with a null language are ignored, and texts with no letters only contribute to the prior.
    Rows are not deduplicated. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    training_df = labelled.select(
        "lang", frames.sanitize_text("text").alias("text")
    ).dropna(subset="lang")
    lang_counts = storage.collect_bounded(
        training_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    lang_counts = lang_counts.sort_by("lang")
    languages = lang_counts["lang"].to_pylist()
    n_texts = lang_counts["count"].to_numpy()

    lang_id = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    indexed_df = training_df.select(lang_id.alias("language"), "text")
    partial_counts = indexed_df.mapInArrow(_count_ngrams, "cell bigint, count bigint")
    cells = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.full((len(languages), BUCKETS), smoothing, np.float64)
    counts.flat[cells["cell"].to_numpy()] += cells["count"].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True))
    matrix = np.ascontiguousarray(log_probabilities.T, np.float32)
    return LanguageModel(tuple(languages), np.log(n_texts / n_texts.sum()), matrix)
