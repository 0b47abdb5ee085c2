"""Vectorized forest traversal for Arrow batches of sparse rows.

Spark has no expression for tree traversal, so this is the only step that runs in Python workers.
The module is pickled by value with each task, so executors need only NumPy and PyArrow.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ABSENT = -1
_MIN_FILTER_BITS = 8
_FILTER_CELLS_PER_ENTRY = 16

# These limits bound memory use. A traversal needs on the order of a hundred bytes per entry and
# several per (row, tree) pair, but Spark batches 10,000 rows regardless of text length.
_SLICE_ENTRIES = 1 << 16
_SLICE_ROWS = 1 << 11


def slice_batches(
    batches: Iterable[pa.RecordBatch], list_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield slices limited by row count and by the number of entries in ``list_col``.

    Row order is preserved, and a row is never split, even if it exceeds the entry limit.
    """
    for batch in batches:
        offsets = np.append(0, np.cumsum(batch[list_col].value_lengths().to_numpy()))
        start = 0
        while start < len(batch):
            max_rows = (
                np.searchsorted(offsets, offsets[start] + _SLICE_ENTRIES, "right")
                - 1
                - start
            )
            n_rows = min(max(int(max_rows), 1), _SLICE_ROWS)
            yield batch.slice(start, n_rows)
            start += n_rows


class SparseRows:
    """A batch's non-zero *entries*, as parallel arrays sorted by row and slot (feature index)."""

    def __init__(self, slots: pa.ListArray, counts: pa.ListArray) -> None:
        self.n_rows = len(slots)
        self.lengths = slots.value_lengths().to_numpy()
        self.row = np.repeat(np.arange(self.n_rows), self.lengths)
        self.slot = slots.flatten().to_numpy()
        self.count = counts.flatten().to_numpy()
        self._keys = self.row << 32 | self.slot
        cells_per_row = _FILTER_CELLS_PER_ENTRY * len(self.slot) // max(self.n_rows, 1)
        self._filter_bits = max(cells_per_row.bit_length(), _MIN_FILTER_BITS)
        self._filter = np.zeros(self.n_rows << self._filter_bits, dtype=bool)
        self._filter[self._filter_cell(self.row, self.slot)] = True

    def find(self, row: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """Return the entry index of each (row, slot) pair, or ``ABSENT`` if there is none.

        Most lookups miss, so a small per-row Bloom-style filter is checked before the binary search.
        """
        entry = np.full(len(row), ABSENT)
        candidates = np.flatnonzero(self._filter[self._filter_cell(row, slot)])
        keys = row[candidates] << 32 | slot[candidates]
        nearest = np.searchsorted(self._keys, keys, side="right") - 1
        entry[candidates] = np.where(self._keys[nearest] == keys, nearest, ABSENT)
        return entry

    def _filter_cell(self, row: np.ndarray, slot: np.ndarray) -> np.ndarray:
        return row << self._filter_bits | slot & ((1 << self._filter_bits) - 1)


class TraversalStep(NamedTuple):
    """One parent-to-child step for each active path, with the entry that determined the branch."""

    path: np.ndarray
    parent: np.ndarray
    child: np.ndarray
    entry: np.ndarray


class ForestTraversal:
    """Routes rows through the arrays of a ``Forest``, using ``count * idf[slot]`` as feature values.

    A comment has few non-zero features, so in most trees it follows the default path (``trunk_*``),
    which is the path of an all-zero feature vector. Traversal therefore starts at the first node on
    that path that splits on a feature present in the row.
    """

    def __init__(self, forest: Mapping[str, np.ndarray], idf: np.ndarray) -> None:
        self.idf = idf
        self.slot = forest["slot"]
        self.threshold = forest["threshold"]
        self.left = forest["left"]
        self.right = forest["right"]
        self.toxic_share = forest["toxic"] / (forest["normal"] + forest["toxic"])
        self.if_absent = np.where(self.threshold >= 0, self.left, self.right)
        self.n_trees = len(forest["root"])

        self.trunk_leaf = forest["root"].copy()
        levels = [np.empty((2, 0), dtype=np.int64)]
        while len(trees := np.flatnonzero(self.slot[self.trunk_leaf] >= 0)):
            levels.append(np.stack([trees, self.trunk_leaf[trees]]))
            self.trunk_leaf[trees] = self.if_absent[self.trunk_leaf[trees]]
        self.trunk_tree, self.trunk_node = np.concatenate(levels, axis=1)
        self.trunk_by_slot = np.argsort(self.slot[self.trunk_node])
        self.trunk_tests = np.bincount(self.slot[self.trunk_node], minlength=len(idf))

    def leaves(self, rows: SparseRows) -> np.ndarray:
        """Return the leaf index that each row reaches in each tree, with shape (rows, trees)."""
        return self._at_leaves(np.arange(len(self.slot), dtype=np.int32), rows)

    def tree_scores(self, rows: SparseRows) -> np.ndarray:
        """Return the toxic fraction of each row's leaf in each tree."""
        return self._at_leaves(self.toxic_share, rows)

    def explain(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's toxic probability and each entry's feature contribution to it."""
        contributions = np.zeros(len(rows.slot))

        def accumulate_contributions(step: TraversalStep) -> None:
            present = step.entry != ABSENT
            delta = (
                self.toxic_share[step.child[present]]
                - self.toxic_share[step.parent[present]]
            )
            np.add.at(contributions, step.entry[present], delta)

        scores = self._at_leaves(self.toxic_share, rows, accumulate_contributions)
        return scores.mean(1), contributions / self.n_trees

    def _at_leaves(
        self,
        node_values: np.ndarray,
        rows: SparseRows,
        on_step: Callable[[TraversalStep], None] | None = None,
    ) -> np.ndarray:
        row, tree, node = self._departures(rows)
        leaf = node.copy()
        for step in self._steps(rows, row, node):
            leaf[step.path] = step.child
            if on_step:
                on_step(step)
        leaf_values = np.tile(node_values[self.trunk_leaf], (rows.n_rows, 1))
        leaf_values[row, tree] = node_values[leaf]
        return leaf_values

    def _departures(
        self, rows: SparseRows
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, tree and start node of each path that needs to be traversed.

        The start node is the first node on the default path that splits on a feature in the row.
        """
        split_counts = self.trunk_tests[rows.slot]
        offsets = np.cumsum(self.trunk_tests)[rows.slot] - np.cumsum(split_counts)
        positions = self.trunk_by_slot[
            np.arange(split_counts.sum()) + np.repeat(offsets, split_counts)
        ]
        row = np.repeat(rows.row, split_counts)
        tree = self.trunk_tree[positions]
        # Default path nodes are in level order, so the smallest position is closest to the root.
        path = row * self.n_trees + tree
        min_positions = np.full(
            rows.n_rows * self.n_trees, len(self.trunk_node), dtype=np.int32
        )
        np.minimum.at(min_positions, path, positions.astype(np.int32))
        first_splits = np.flatnonzero(min_positions[path] == positions)
        return (
            row[first_splits],
            tree[first_splits],
            self.trunk_node[positions[first_splits]],
        )

    def _steps(
        self, rows: SparseRows, row: np.ndarray, node: np.ndarray
    ) -> Iterator[TraversalStep]:
        tfidf = rows.count * self.idf[rows.slot]
        path = np.arange(len(row))
        while len(path):
            entry = rows.find(row[path], self.slot[node])
            child = self.if_absent[node]
            present = np.flatnonzero(entry != ABSENT)
            split_nodes = node[present]
            goes_left = tfidf[entry[present]] <= self.threshold[split_nodes]
            child[present] = np.where(
                goes_left, self.left[split_nodes], self.right[split_nodes]
            )
            yield TraversalStep(path, node, child, entry)
            active = np.flatnonzero(self.slot[child] >= 0)
            path, node = path[active], child[active]


class BroadcastTraversal:
    """Lazily builds a ``ForestTraversal`` from broadcast arguments inside a task."""

    def __init__(self, arguments: Broadcast) -> None:
        self._arguments = arguments
        self._walk = None

    def get(self) -> ForestTraversal:
        """Return the task's traversal, which is cached and reused across its batches."""
        if self._walk is None:
            self._walk = ForestTraversal(*self._arguments.value)
        return self._walk
