"""Word shingling, MinHash sketches and exact set intersection sizes for batches of texts."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonewatch.llm import batches

SKETCH_TOKENS = 128
TOKEN_DTYPE = np.dtype("<u2")

_MAX_CELLS_PER_CHUNK = 1 << 22


class Shingles(NamedTuple):
    """A flat array of 64-bit shingle hashes, with the offsets that delimit each text."""

    hashes: np.ndarray
    bounds: np.ndarray

    def by_text(self) -> list[np.ndarray]:
        """Return each text's hashes in word order, including duplicates."""
        return [
            self.hashes[start:stop] for start, stop in pairwise(self.bounds.tolist())
        ]


def compute_shingles(texts: pa.Array, length: int) -> Shingles:
    """Hash each window of ``length`` lowercased words.

    A shorter text with at least one word produces a single shingle.
    """
    words = batches.split_words(pc.utf8_lower(texts))
    n_words = np.bincount(words.row, minlength=len(texts))
    # Zero-pad each text so short texts fill a window and shingles never span two texts.
    padding = length - 1
    padded = np.zeros(len(words.row) + padding * len(texts), np.uint64)
    padded[np.arange(len(words.row)) + padding * words.row] = words.hashes[words.entry]
    hashes = padded[: len(padded) - padding].copy()
    for offset in range(1, length):
        hashes *= batches.MULTIPLIER_64
        hashes += padded[offset : offset + len(hashes)]
    counts = np.maximum(n_words - padding, n_words > 0)
    bounds = np.append(0, np.cumsum(counts))
    n_skipped = np.cumsum(n_words + padding) - (n_words + padding) - bounds[:-1]
    return Shingles(
        hashes[np.arange(bounds[-1]) + np.repeat(n_skipped, counts)], bounds
    )


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text."""
    chunks = (
        compute_shingles(texts[span], length) for span in batches.chunk_slices(texts)
    )
    sorted_hashes = (np.sort(hashes) for chunk in chunks for hashes in chunk.by_text())
    return [hashes[batches.run_bounds(hashes)[:-1]] for hashes in sorted_hashes]


def minhash_sketches(shingles: Shingles, seed: int) -> np.ndarray:
    """Compute 128 MinHash values per text, each truncated to a 16-bit token.

    Two sketches match at a given position with probability equal to the texts' Jaccard similarity.
    """
    multipliers = np.random.default_rng(seed).integers(
        1 << 32, size=SKETCH_TOKENS, dtype=np.uint32
    )
    nonempty_rows = np.flatnonzero(np.diff(shingles.bounds))
    starts = shingles.bounds[nonempty_rows]
    values = (shingles.hashes >> 32).astype(np.uint32)
    sketches = np.zeros((len(shingles.bounds) - 1, SKETCH_TOKENS), TOKEN_DTYPE)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(multipliers | 1):
        np.multiply(values, multiplier, out=permuted)
        sketches[nonempty_rows, i] = np.minimum.reduceat(permuted, starts)
    return sketches


def intersection_sizes(
    sets: Sequence[np.ndarray], rows: slice, columns: slice
) -> np.ndarray:
    """Return the pairwise intersection sizes of ``sets[rows]`` and ``sets[columns]``.

    Entries that compare a set with itself are not meaningful.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    doc_freqs = np.diff(batches.run_bounds(elements[order]))
    set_ids = set_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    element_ids = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    sizes = np.zeros((len(sets[rows]), len(sets[columns])))
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // len(sets))
    for start in range(0, len(doc_freqs), chunk_size):
        chunk = slice(*np.searchsorted(element_ids, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, len(doc_freqs) - start)), np.float32
        )
        incidence[set_ids[chunk], element_ids[chunk] - start] = 1
        sizes += incidence[rows] @ incidence[columns].T
    return sizes
