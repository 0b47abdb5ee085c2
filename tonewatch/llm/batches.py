"""Executor-side helpers for chunking Arrow batches and hashing words and character n-grams."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

# Per-row overhead, which caps a chunk at 4,097 rows even if its texts are empty.
_ROW_BYTES = 256

_WINDOW_CHARS = 1 << 16

# Odd multipliers derived from the golden ratio, for 32-bit and 64-bit polynomial hashes.
_MULTIPLIER_32 = np.uint32(0x9E3779B1)
MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    return [slice(*bounds) for bounds in pairwise(run_bounds(values).tolist())]


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return slices of about 1 MB of whole texts each, to keep intermediate arrays small."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    return run_slices(np.cumsum(row_sizes) // CHUNK_BYTES)


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by applying ``chunk_slices`` to their ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"]))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key_col`` so that no group spans two batches."""
    buffered = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffered, batch])
        last_group_start = run_bounds(combined[key_col].to_numpy())[-2]
        if last_group_start:
            yield combined[:last_group_start]
        buffered = [combined[last_group_start:]]
    yield from buffered


def to_python_strings(texts: pa.Array) -> np.ndarray:
    """Convert an Arrow string array to a NumPy array of Python strings."""
    return texts.to_numpy(zero_copy_only=False)


class TokenizedTexts(NamedTuple):
    """A vocabulary and its hashes, with the vocabulary index and row index of each token."""

    vocabulary: np.ndarray
    hashes: np.ndarray
    entry: np.ndarray
    row: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on whitespace."""
    token_lists = pc.utf8_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    vocabulary = to_python_strings(encoded.dictionary)
    token_ids = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, vocabulary)), np.uint64
    )
    is_word = token_ids != pc.index(encoded.dictionary, "").as_py()
    row_indices = pc.list_parent_indices(token_lists).to_numpy()
    return TokenizedTexts(vocabulary, hashes, token_ids[is_word], row_indices[is_word])


def char_ngrams(
    texts: Sequence[str], ngram_range: range, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of text indices and ``hash_bits``-bit hashes for all character n-grams.

    Texts are concatenated and hashed in fixed-size windows to bound working memory on long texts.
    """
    stream = "".join(texts)
    offsets = np.append(
        0, np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    )
    text_indices = np.arange(len(texts), dtype=np.uint32)
    for start in range(0, len(stream), _WINDOW_CHARS):
        window = stream[start : start + _WINDOW_CHARS + ngram_range[-1] - 1]
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        char_to_text = np.repeat(
            text_indices, np.diff(offsets.clip(start, start + len(window)))
        )
        hashes = np.ones(len(code_points), np.uint32)
        for last_pos in range(min(ngram_range[-1], len(code_points))):
            count = min(len(code_points) - last_pos, _WINDOW_CHARS)
            hashes = (
                hashes[:count] + code_points[last_pos : last_pos + count]
            ) * _MULTIPLIER_32
            if last_pos + 1 in ngram_range:
                in_same_text = (
                    char_to_text[:count] == char_to_text[last_pos : last_pos + count]
                )
                yield char_to_text[:count][in_same_text], hashes[in_same_text] >> (
                    32 - hash_bits
                )
