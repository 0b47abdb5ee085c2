"""Text quality classifier using supervised subword embeddings, based on Joulin et al. (2016).

Words, character n-grams and word bigrams are hashed into a single embedding table. The embeddings
are mean-pooled and passed through a linear layer and a softmax. Case and punctuation are preserved
because they are strong quality signals.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm import batches, frames

_BITS = 18
_NGRAM_LENGTHS = range(3, 6)
_LABELS = (0, 1)

# Two reserved features follow the hash buckets. Every text has the first, so the mean is defined
# for empty texts. The second marks any consecutive repeated word, so it generalizes to unseen words.
_END_OF_TEXT = 1 << _BITS
_REPEATED_WORD = _END_OF_TEXT + 1
N_FEATURES = _REPEATED_WORD + 1

# Upweight repetitions so they are not diluted by the word's character n-grams.
_REPETITION_COUNT = 4

MAX_DIMENSION = 64


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters and sample size limits.

    Whole texts are sampled by id hash, up to ``max_rows`` rows and ``max_bytes`` bytes. SGD runs
    for ``epochs`` epochs, or more if needed to reach ``min_steps`` steps.
    """

    max_rows: int = 5_000
    max_bytes: int = 32 << 20
    dimension: int = 8
    epochs: int = 3
    min_steps: int = 5_000
    learning_rate: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.dimension <= MAX_DIMENSION:
            raise ValueError(f"the dimension must be between 1 and {MAX_DIMENSION}")


class FeatureBag(NamedTuple):
    """A text's distinct feature ids and their relative frequencies."""

    features: np.ndarray
    shares: np.ndarray


class _ExampleBuffer:
    """Labelled feature bags packed into two large buffers.

    Unlike many small allocations, large buffers are returned to the OS when freed.
    """

    def __init__(self) -> None:
        self.labels: list[int] = []
        self._features = array("i")
        self._shares = array("f")
        self._bounds = [0]

    def add(self, bag: FeatureBag, label: int) -> None:
        self.labels.append(label)
        self._features.frombytes(bag.features.tobytes())
        self._shares.frombytes(bag.shares.tobytes())
        self._bounds.append(len(self._features))

    def bag(self, row: int) -> FeatureBag:
        span = slice(self._bounds[row], self._bounds[row + 1])
        return FeatureBag(
            np.asarray(self._features)[span], np.asarray(self._shares)[span]
        )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BITS)).astype(np.intp)


def _word_features(
    words: batches.TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (vocabulary index, feature id) arrays for the distinct words and their n-grams."""
    yield np.arange(len(words.vocabulary)), _hash_to_bucket(words.hashes)
    delimited_words = [f"<{word}>" for word in words.vocabulary]
    yield from batches.char_ngrams(delimited_words, _NGRAM_LENGTHS, _BITS)


def _pair_features(words: batches.TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature id of each word bigram."""
    hashes = words.hashes[words.entry]
    features = _hash_to_bucket(hashes[:-1] * batches.MULTIPLIER_64 + hashes[1:])
    is_repeated = hashes[:-1] == hashes[1:]
    features[is_repeated] = _REPEATED_WORD
    counts = (words.row[:-1] == words.row[1:]) * np.where(
        is_repeated, _REPETITION_COUNT, 1
    )
    return np.repeat(words.row[1:], counts), np.repeat(features, counts)


def extract_features(text: str) -> FeatureBag:
    """Extract the bag of features for a single text."""
    words = batches.split_words(pa.array([text]))
    word_counts = np.bincount(words.entry, minlength=len(words.vocabulary))
    vocab_ids, word_features = map(
        np.concatenate, zip(*_word_features(words), strict=True)
    )
    extra_features = np.append(_pair_features(words)[1], _END_OF_TEXT)
    features, inverse = np.unique(
        np.append(word_features, extra_features), return_inverse=True
    )
    counts = np.bincount(
        inverse, np.append(word_counts[vocab_ids], np.ones(len(extra_features)))
    )
    return FeatureBag(
        features.astype(np.int32), (counts / counts.sum()).astype(np.float32)
    )


def _feature_means(texts: pa.Array, values: np.ndarray) -> np.ndarray:
    """Average ``values`` over each text's features, computing each distinct word's sum once."""
    words = batches.split_words(texts)
    word_sums, word_feature_counts = np.zeros((2, len(words.vocabulary)))
    for vocab_ids, feature_ids in _word_features(words):
        word_sums += np.bincount(vocab_ids, values[feature_ids], len(word_sums))
        word_feature_counts += np.bincount(vocab_ids, minlength=len(word_sums))
    bigram_rows, bigram_features = _pair_features(words)
    sums = values[_END_OF_TEXT] + np.bincount(
        bigram_rows, values[bigram_features], len(texts)
    )
    counts = 1.0 + np.bincount(bigram_rows, minlength=len(texts))
    sums += np.bincount(words.row, word_sums[words.entry], len(texts))
    counts += np.bincount(words.row, word_feature_counts[words.entry], len(texts))
    return sums / counts


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Feature embeddings and the linear layer that maps their mean to logits for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for the full text, treating null as an empty string.

        The output layer is linear, so it is applied to the embedding table up front and only one
        scalar per feature is broadcast.
        """
        logits = self.embeddings.astype(np.float64) @ self.output + self.bias
        broadcast_weights = SparkContext.getOrCreate().broadcast(
            logits[:, 1] - logits[:, 0]
        )

        @F.arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            log_odds = np.zeros(len(texts))
            for chunk in batches.chunk_slices(texts):
                log_odds[chunk] = _feature_means(texts[chunk], broadcast_weights.value)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return score_quality(frames.sanitize_text(text))


def _fit_sgd(examples: _ExampleBuffer, settings: TrainingSettings) -> list[np.ndarray]:
    """Fit the embeddings, the output layer and its bias by stochastic gradient descent."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((N_FEATURES, settings.dimension), np.float32)
    output = rng.normal(0, settings.dimension**-0.5, (settings.dimension, len(_LABELS)))
    bias = np.zeros(len(_LABELS))
    labels = examples.labels
    epochs = (
        max(settings.epochs, -(-settings.min_steps // len(labels))) if labels else 0
    )
    order = [row for _ in range(epochs) for row in rng.permutation(len(labels))]
    for step, row in enumerate(order):
        features, frequencies = examples.bag(row)
        vectors = embeddings.take(features, axis=0)
        mean = frequencies @ vectors
        logits = mean @ output + bias
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[labels[row]] -= 1
        error *= settings.learning_rate * (1 - step / len(order))
        # Divide by the frequencies' squared norm so the mean's update is independent of text length.
        update = (output @ error / (frequencies @ frequencies)).astype(np.float32)
        embeddings[features] = vectors - frequencies[:, None] * update
        output -= np.outer(mean, error) / max(1.0, mean @ mean)
        bias -= error
    return [embeddings, output, bias]


def fit(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    *,
    id_column: str = "doc_id",
    label_column: str = "quality",
) -> QualityModel:
    """Train the model on a single executor, using a bounded sample of the labelled documents.

    Rows with a null id or a label other than 0 or 1 are ignored. Rows are deduplicated, and a
    document with both labels yields one example per label. Null text is treated as empty. With no
    training examples, the model scores every text 0.5.
    """
    doc_id = F.col(id_column).alias("id")
    raw_labels = labels.select(doc_id, F.col(label_column).alias("label"))
    valid_labels = raw_labels.filter(F.col("label").isin(*_LABELS)).dropna().distinct()
    sampled_labels = F.broadcast(
        frames.bounded_sample(valid_labels, "id", settings.max_rows)
    )
    texts = documents.select(doc_id, frames.sanitize_text("text").alias("text"))
    labelled = (
        texts.join(sampled_labels, "id").withColumn("id", F.xxhash64("id")).distinct()
    )

    def train(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = _ExampleBuffer()
        remaining_bytes = settings.max_bytes
        for batch in record_batches:
            sizes = pc.binary_length(batch["text"]).tolist()
            for text, label, size in zip(
                batch["text"], batch["label"], sizes, strict=True
            ):
                if size <= remaining_bytes and len(examples.labels) < settings.max_rows:
                    remaining_bytes -= size
                    examples.add(extract_features(text.as_py()), int(label.as_py()))
        serialized = [
            param.astype(np.float32).tobytes() for param in _fit_sgd(examples, settings)
        ]
        yield pa.record_batch({"part": serialized})

    sorted_examples = labelled.repartition(1).sortWithinPartitions(
        "id", "label", "text"
    )
    buffers = (
        sorted_examples.mapInArrow(train, "part binary").toArrow()["part"].to_pylist()
    )
    params = [np.frombuffer(buffer, np.float32) for buffer in buffers]
    embeddings, output, bias = params or _fit_sgd(_ExampleBuffer(), settings)
    return QualityModel(
        embeddings.reshape(N_FEATURES, -1), output.reshape(-1, len(_LABELS)), bias
    )
