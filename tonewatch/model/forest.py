"""A binary classification forest stored as flat arrays, with conversion to and from tables."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

LEAF = -1
MAX_DEPTH = 30

# Limits memory use and broadcast size. Large enough for 100 complete trees of depth 15.
MAX_NODES = 1 << 23

_SPLIT_FIELDS = ("slot", "threshold", "left_child", "right_child")


class Forest(NamedTuple):
    """A decision forest stored as parallel arrays.

    ``tree_no`` and ``root`` have one entry per tree; the other arrays have one entry per node.

    A row goes to ``left`` if its feature at index ``slot`` is at most ``threshold``, and to
    ``right`` otherwise. Leaves have ``slot`` set to ``LEAF``. ``normal`` and ``toxic`` are each
    node's per-class training weights.
    """

    tree_no: np.ndarray
    root: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    normal: np.ndarray
    toxic: np.ndarray

    @classmethod
    def of_roots(cls, normal: np.ndarray, toxic: np.ndarray) -> Self:
        """Build a forest of single-leaf trees with the given training weights."""
        trees = np.arange(len(normal))
        unset = np.full(len(trees), LEAF)
        return cls(
            trees, trees, unset, np.zeros(len(trees)), unset, unset, normal, toxic
        )

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> Self:
        """Build a forest from a table in the ``to_nodes`` schema, sorted by tree and ``node_no``.

        Raises ``ValueError`` unless every path ends in a leaf of the same tree.
        """

        def read_column(name: str, fill_value: float = LEAF) -> np.ndarray:
            return (
                nodes[name]
                .cast(pa.scalar(fill_value).type)
                .fill_null(fill_value)
                .to_numpy()
            )

        root = np.flatnonzero(read_column("node_no") == 0)
        if not len(root):
            raise ValueError("it has no trees")
        tree_sizes = np.diff(root, append=nodes.num_rows)
        slot = read_column("slot")
        threshold = read_column("threshold", np.nan)
        children = np.stack([read_column("left_child"), read_column("right_child")])
        has_valid_children = (
            (children > 0) & (children < np.repeat(tree_sizes, tree_sizes))
        ).all(axis=0)
        if not np.all(
            (slot == LEAF) | ((slot >= 0) & has_valid_children & ~np.isnan(threshold))
        ):
            raise ValueError("a split lacks its slot, its threshold or a child")
        normal = read_column("count_0", np.nan)
        toxic = read_column("count_1", np.nan)
        if not np.all(normal + toxic > 0):
            raise ValueError("a node has no training weight")
        left, right = children + np.repeat(root, tree_sizes)
        forest = cls(
            read_column("tree_no")[root],
            root,
            slot,
            threshold,
            left,
            right,
            normal,
            toxic,
        )
        if any(depth > MAX_DEPTH for depth, _ in enumerate(forest._levels())):
            raise ValueError(f"a tree has a cycle or is deeper than {MAX_DEPTH}")
        return forest

    def to_nodes(self) -> pa.Table:
        """Return one row per node, numbered breadth-first within each tree.

        Split fields are null for leaves. ``count_0`` and ``count_1`` are the training weights of
        labels 0 and 1.
        """
        levels = [
            (*level, np.full(len(level[0]), n))
            for n, level in enumerate(self._levels())
        ]
        level_order = np.concatenate(levels, axis=1)
        node, tree, depth = level_order[:, np.argsort(level_order[1], kind="stable")]
        node_no = np.zeros(len(self.slot), dtype=np.int32)
        node_no[node] = np.arange(len(node)) - np.searchsorted(tree, tree)
        is_leaf = self.slot[node] == LEAF
        return pa.table(
            {
                "tree_no": pa.array(self.tree_no[tree], pa.int32()),
                "node_no": node_no[node],
                "depth": pa.array(depth, pa.int32()),
                "slot": pa.array(self.slot[node], pa.int32(), mask=is_leaf),
                "threshold": pa.array(self.threshold[node], mask=is_leaf),
                "left_child": pa.array(node_no[self.left[node]], mask=is_leaf),
                "right_child": pa.array(node_no[self.right[node]], mask=is_leaf),
                "count_0": self.normal[node],
                "count_1": self.toxic[node],
            }
        )

    def to_trees(self, model_id: int, first_tree_id: int) -> pa.Table:
        """Return one row per tree with its nodes as an array, matching the model store schema."""
        nodes = self.to_nodes()
        fields = {name: nodes[name] for name in _SPLIT_FIELDS}
        fields |= {
            name: nodes[name].cast(pa.int64()) for name in ("count_0", "count_1")
        }
        offsets = np.append(
            np.flatnonzero(nodes["node_no"].to_numpy() == 0), nodes.num_rows
        )
        structs = pa.table(fields).to_struct_array().combine_chunks()
        return pa.table(
            {
                "tree_id": first_tree_id + np.arange(len(self.root)),
                "model_id": np.full(len(self.root), model_id),
                "tree_no": pa.array(self.tree_no, pa.int32()),
                "nodes": pa.ListArray.from_arrays(offsets, structs),
            }
        )

    def split(
        self,
        leaves: np.ndarray,
        slot: np.ndarray,
        threshold: np.ndarray,
        right_normal: np.ndarray,
        right_toxic: np.ndarray,
    ) -> Self:
        """Return a forest with each of ``leaves`` split in two, appending the new leaves at the end."""
        n_nodes, n_splits = len(self.slot), len(leaves)
        if n_nodes + 2 * n_splits > MAX_NODES:
            raise ValueError(
                f"the forest exceeds {MAX_NODES:,} nodes; lower its size or depth"
            )

        def pad_and_update(
            node_values: np.ndarray, split_values: np.ndarray
        ) -> np.ndarray:
            padded = np.pad(node_values, (0, 2 * n_splits), constant_values=LEAF)
            padded[leaves] = split_values
            return padded

        left = n_nodes + np.arange(n_splits)
        return self._replace(
            slot=pad_and_update(self.slot, slot),
            threshold=pad_and_update(self.threshold, threshold),
            left=pad_and_update(self.left, left),
            right=pad_and_update(self.right, left + n_splits),
            normal=np.concatenate(
                [self.normal, self.normal[leaves] - right_normal, right_normal]
            ),
            toxic=np.concatenate(
                [self.toxic, self.toxic[leaves] - right_toxic, right_toxic]
            ),
        )

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the node indices and their tree indices at each depth, starting from the roots."""
        nodes = self.root
        trees = np.arange(len(self.root))
        while len(nodes):
            yield nodes, trees
            is_split = self.slot[nodes] != LEAF
            children = np.concatenate(
                [self.left[nodes[is_split]], self.right[nodes[is_split]]]
            )
            nodes, first_indices = np.unique(children, return_index=True)
            trees = np.tile(trees[is_split], 2)[first_indices]
