"""Builds duplicate clusters from the links that tasks find between rows.

Each task emits *link stats*: the neighbour count and minimum reachable id of every row it linked.
A dense group therefore produces one row per member rather than one per pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm import frames
from tonewatch.sources import storage

LINK_STATS_SCHEMA = "id bigint, n_links bigint, root bigint"

_RELINKED_SCHEMA = "node bigint, parent bigint, component bigint, unsettled boolean"
_NO_OWNER = -1


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``range(n_nodes)``."""
    root = np.arange(n_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
    return root


class LinkAccumulator:
    """Accumulates one task's links between rows, each representing a set of exact duplicates."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray) -> None:
        self._ids, self._copies = ids, copies
        self._n_links = np.zeros(len(ids), np.int64)
        self._root = np.arange(len(ids))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the rows at these indices. Each pair must be added only once."""
        np.add.at(self._n_links, left, self._copies[right])
        np.add.at(self._n_links, right, self._copies[left])
        merged = find_component_roots(
            len(self._ids), self._root[left], self._root[right]
        )
        self._root = merged[self._root]

    def by_row(self) -> pa.RecordBatch:
        """Return the link count and minimum reachable id of every row, in input order."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._root, self._ids)
        columns = {
            "id": self._ids,
            "n_links": self._n_links,
            "root": min_ids[self._root],
        }
        return pa.record_batch(columns)

    def findings(self) -> pa.RecordBatch:
        """Return link stats for rows with at least one link."""
        return self.by_row().filter(self._n_links > 0)


def _relink(links: pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite a partition's links as two-level star graphs with the same connectivity.

    Within a component, each node points to the smallest node in its own partition, and those hubs
    point to the root. This spreads the links of a very large component evenly across partitions.
    """
    endpoints = np.append(links["node"].to_numpy(), links["parent"].to_numpy())
    ids, first_index, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    partition = np.append(
        links["node_part"].to_numpy(), links["parent_part"].to_numpy()
    )[first_index]
    is_local = partition == links["owner"][0].as_py()
    nodes = np.arange(len(ids))
    link_keys = np.unique(inverse[: len(links)] * len(ids) + inverse[len(links) :])
    child, parent = np.divmod(link_keys, len(ids))

    root = find_component_roots(len(ids), child, parent)
    star_key = root * (int(partition.max()) + 1) + partition
    _, hubs, hub_index = np.unique(star_key, return_index=True, return_inverse=True)
    new_parent = np.where(hubs[hub_index] == nodes, root, hubs[hub_index])
    # The partition that owns the smaller endpoint has the same link and preserves connectivity.
    is_redundant = (new_parent == nodes) | is_local & ~is_local[new_parent] & np.isin(
        nodes * len(ids) + new_parent, link_keys
    )

    n_parents = np.bincount(child, minlength=len(ids))
    has_remote_child = np.bincount(parent[~is_local[child]], minlength=len(ids)) > 0
    return pa.record_batch(
        {
            "node": ids,
            "parent": pa.array(ids[new_parent], mask=is_redundant),
            "component": pa.array(ids[root], mask=~is_local),
            "unsettled": is_local & (n_parents + has_remote_child > 1),
        }
    ).filter(is_local | ~is_redundant)


def _relink_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        yield _relink(pa.concat_batches(buffered))


def connected_components(
    links: DataFrame, scratch: storage.ScratchSpace, links_per_part: int = 500_000
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the minimum reachable id.

    Nodes are hash-partitioned, and in each iteration a partition compresses the paths of its nodes.
    The iteration count is logarithmic in the longest path. The algorithm converges when no node has
    two parents and only roots have children in other partitions, so that each partition can resolve
    the roots of all its nodes.

    The first iteration sends a link only to the partition of its larger endpoint. This leaves a
    root with one link from each partition, regardless of its original degree.

    Partitions are held in memory, so there is at least one per ``links_per_part`` links.
    """
    n_partitions = max(
        frames.get_shuffle_partitions(links), math.ceil(links.count() / links_per_part)
    )
    partition_columns = {
        f"{endpoint}_part": F.pmod(F.hash(endpoint), n_partitions)
        for endpoint in ("node", "parent")
    }

    def compress_paths(df: DataFrame, owner: Column, partition_by: str) -> DataFrame:
        distinct_links = (
            df.filter(F.col("node") > F.col("parent"))
            .select("node", "parent")
            .distinct()
        )
        partitioned = (
            distinct_links.withColumns(partition_columns)
            .withColumn("owner", owner)
            .repartitionById(n_partitions, partition_by)
        )
        return partitioned.mapInArrow(_relink_partition, _RELINKED_SCHEMA)

    endpoints = links.columns
    oriented = links.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    relinked = compress_paths(oriented, F.lit(_NO_OWNER), "node_part")
    endpoint_partitions = F.explode(F.array_distinct(F.array(*partition_columns)))
    while True:
        relinked = scratch.materialize(
            compress_paths(relinked, endpoint_partitions, "owner")
        )
        if not relinked.filter("unsettled").count():
            return relinked.filter(F.col("component").isNotNull()).select(
                "node", "component"
            )


def with_duplicate_stats(df: DataFrame) -> DataFrame:
    """Add the row count (``copies``) and minimum id (``representative``) per ``fingerprint``."""
    aggregates = {"representative": F.min("id"), "copies": F.count("*")}
    return frames.with_group_totals(df, "fingerprint", "id", aggregates).drop(
        "fingerprint"
    )


def assign_clusters(
    members: DataFrame, link_stats: DataFrame, scratch: storage.ScratchSpace
) -> DataFrame:
    """Return a materialized DataFrame of ``id``, ``n_links`` and ``class_id`` for each member.

    ``members`` is the output of ``with_duplicate_stats``, and ``link_stats`` holds the materialized
    stats of its representatives. Exact duplicates inherit their representative's neighbours and
    count as neighbours of each other.
    """
    components = connected_components(link_stats.select("id", "root"), scratch)
    representative_stats = [
        link_stats.select(F.col("id").alias("representative"), "n_links"),
        components.withColumnRenamed("node", "representative"),
    ]
    combined = members.select("id", "representative", "copies")
    for stats in representative_stats:
        combined = combined.unionByName(stats, allowMissingColumns=True)
    aggregates = {
        "partners": F.zeroifnull(F.sum("n_links")),
        "smallest": F.min("component"),
    }
    enriched = frames.with_group_totals(combined, "representative", "id", aggregates)
    result = enriched.filter(F.col("id").isNotNull()).select(
        "id",
        (F.col("partners") + F.col("copies") - 1).alias("n_links"),
        F.least("smallest", "representative").alias("class_id"),
    )
    return storage.materialize(result, "classes")
