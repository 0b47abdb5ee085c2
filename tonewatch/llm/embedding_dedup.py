"""Clusters near-duplicate embeddings using one HNSW graph per shard.

Identical vectors are indexed once. Distinct vectors are hash-partitioned into shards, which spreads
dense clusters evenly. Each pair of shards is then compared in one task, where each shard's vectors
query the other's graph. The number of searches scales with vectors times shards, so make shards as
large as executor memory allows. Shard pairs are processed in *waves*, each of which shuffles only a
few copies of the index, regardless of the shard count, and materializes its link stats.

Graph search cannot list all neighbours of a vector in a dense cluster, so those vectors fall back
to a brute-force scan of the other shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.llm import components, hnsw
from tonewatch.llm.components import LinkAccumulator
from tonewatch.sources import storage

_MAX_CELLS_PER_CHUNK = 1 << 21

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchSettings:
    """Cosine similarity threshold and settings for graph construction, search and recall tuning.

    There are at least ``min_shards`` shards, each with up to roughly ``shard_rows`` vectors. The
    beam width starts at ``first_beam`` and grows until search reaches ``target_recall`` against
    brute force, measured on ``audit_queries`` real queries and as many synthetic queries at the
    threshold. Each wave pairs a shard with ``guests_per_wave`` others in each direction on a ring.
    """

    threshold: float = 0.95
    target_recall: float = 0.95
    shard_rows: int = 100_000
    min_shards: int = 4
    guests_per_wave: int = 2
    degree: int = 32
    build_beam: int = 48
    first_beam: int = 16
    audit_queries: int = 400
    seed: int = 42


def _normalize_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Rescale first to avoid overflow or underflow when squaring extreme values.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_shard_graph(shard: pa.Table, settings: SearchSettings) -> pa.Table:
    """Build a shard's HNSW graph and attach each vector's adjacency lists, bottom layer first."""
    permutation = np.random.default_rng(settings.seed).permutation(len(shard))
    nodes = shard.sort_by("id").take(permutation)
    vectors = _normalize_vectors(nodes["vector"])
    graph = hnsw.build_graph(
        vectors, settings.degree, settings.build_beam, settings.threshold
    )
    node_indices = np.concatenate(
        [np.arange(len(layer)) for layer in graph.layers[::-1]]
    )
    links = np.vstack(graph.layers[::-1])[np.argsort(node_indices, kind="stable")]
    offsets = np.append(0, np.cumsum(np.bincount(node_indices))) * settings.degree
    with_position = nodes.append_column("position", pa.array(np.arange(len(nodes))))
    return with_position.append_column(
        "links", pa.ListArray.from_arrays(offsets, links.ravel())
    )


class _Shard:
    """A deserialized shard index for finding vectors within the similarity threshold of a query."""

    def __init__(self, nodes: pa.Table, settings: SearchSettings) -> None:
        self._settings = settings
        self.vectors = _normalize_vectors(nodes["vector"])
        links = pc.list_flatten(nodes["links"]).to_numpy().reshape(-1, settings.degree)
        layer_counts = (
            pc.list_value_length(nodes["links"]).to_numpy() // settings.degree
        )
        offsets = np.cumsum(layer_counts) - layer_counts
        layers = [
            links[offsets[layer_counts > level] + level]
            for level in range(layer_counts.max())
        ]
        self._graph = hnsw.Graph(self.vectors.astype(np.float32), layers[::-1])
        self.is_linked = (layers[0] != hnsw.NO_NODE).any(axis=1)

    def scan(self, queries: np.ndarray) -> Iterator[Pairs]:
        """Yield all (query, neighbour) index pairs by brute force, in fixed-size chunks."""
        chunk_size = max(1, _MAX_CELLS_PER_CHUNK // len(self.vectors))
        for start in range(0, len(queries), chunk_size):
            similarities = queries[start : start + chunk_size] @ self.vectors.T
            query, neighbour = np.nonzero(similarities >= self._settings.threshold)
            yield query + start, neighbour

    def search(self, queries: np.ndarray, beam_width: int) -> Pairs:
        """Return the pairs found by graph search, verifying cosine similarity in double precision."""
        chunk_size = max(1, _MAX_CELLS_PER_CHUNK // (beam_width * queries.shape[1]))
        pairs = []
        for start in range(0, len(queries), chunk_size):
            chunk = queries[start : start + chunk_size]
            candidates = self._graph.search(chunk, beam_width)
            similarities = np.matmul(
                self.vectors.take(candidates, axis=0), chunk[:, :, None]
            )[:, :, 0]
            row, col = np.nonzero(
                (similarities >= self._settings.threshold)
                & (candidates != hnsw.NO_NODE)
            )
            pairs.append(np.vstack([row + start, candidates[row, col]]))
        return tuple(np.hstack(pairs))

    def audited_beam(self, queries: np.ndarray) -> int:
        """Double the beam width until recall against brute force meets the target, and return it.

        Returns 0 if a wider search would compare more vectors than a full scan.
        """
        audit_queries = self._audit_queries(queries)
        beam_width = self._settings.first_beam
        expected = sum(
            np.bincount(query[self.is_linked[neighbour]], minlength=len(audit_queries))
            for query, neighbour in self.scan(audit_queries)
        )
        while True:
            retrieved = np.bincount(
                self.search(audit_queries, beam_width)[0], minlength=len(audit_queries)
            )
            is_sparse = retrieved < hnsw.MAX_CLOSE_NEIGHBOURS
            if (
                retrieved[is_sparse].sum()
                >= self._settings.target_recall * expected[is_sparse].sum()
            ):
                return beam_width
            beam_width *= 2
            if beam_width * self._settings.degree > len(self.vectors):
                return 0

    def _audit_queries(self, queries: np.ndarray) -> np.ndarray:
        """Return sampled real queries plus shard vectors rotated to just within the threshold."""
        rng = np.random.default_rng(self._settings.seed)
        n_queries = self._settings.audit_queries
        targets = self.vectors[rng.choice(np.flatnonzero(self.is_linked), n_queries)]
        orthogonal = rng.standard_normal(targets.shape)
        orthogonal -= targets * (orthogonal * targets).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-12)
        angle = 0.999 * math.acos(self._settings.threshold)
        real_queries = rng.choice(queries, min(n_queries, len(queries)), replace=False)
        return np.vstack(
            [real_queries, math.cos(angle) * targets + math.sin(angle) * orthogonal]
        )

    def answer(self, query_shard: Self) -> tuple[Pairs, np.ndarray]:
        """Return pairs from a recall-tuned search and a mask of queries that need a full scan."""
        query_indices = np.flatnonzero(query_shard.is_linked)
        queries = query_shard.vectors[query_indices]
        if not (
            len(query_indices)
            and self.is_linked.any()
            and (beam_width := self.audited_beam(queries))
        ):
            return tuple(np.empty((2, 0), np.int64)), np.ones(
                len(query_shard.vectors), bool
            )
        query, neighbour = self.search(queries, beam_width)
        n_neighbours = np.bincount(
            query_indices[query], minlength=len(query_shard.vectors)
        )
        return (query_indices[query], neighbour), ~query_shard.is_linked | (
            n_neighbours >= hnsw.MAX_CLOSE_NEIGHBOURS
        )


def _pairs_between(left_shard: _Shard, right_shard: _Shard) -> Iterator[Pairs]:
    """Yield the links between two shards, deduplicated across both search directions."""
    forward, left_needs_scan = right_shard.answer(left_shard)
    reverse, right_needs_scan = (
        (forward, left_needs_scan)
        if left_shard is right_shard
        else left_shard.answer(right_shard)
    )
    left, right = np.unique(np.hstack([forward, reverse[::-1]]), axis=1)
    is_sparse = ~left_needs_scan[left] & ~right_needs_scan[right]
    yield left[is_sparse], right[is_sparse]
    left_scan_rows = np.flatnonzero(left_needs_scan)
    right_scan_rows = np.flatnonzero(right_needs_scan)
    for query, right in right_shard.scan(left_shard.vectors[left_scan_rows]):
        yield left_scan_rows[query], right
    for query, left in left_shard.scan(right_shard.vectors[right_scan_rows]):
        yield left[~left_needs_scan[left]], right_scan_rows[
            query[~left_needs_scan[left]]
        ]


def _index_shard(table: pa.Table, settings: SearchSettings) -> pa.Table:
    """Build a shard's graph and add each vector's intra-shard link stats."""
    nodes = _build_shard_graph(table, settings)
    accumulator = LinkAccumulator(nodes["id"].to_numpy(), nodes["copies"].to_numpy())
    shard = _Shard(nodes, settings)
    for left, right in _pairs_between(shard, shard):
        accumulator.add(left[left < right], right[left < right])
    stats = accumulator.by_row()
    return nodes.append_column("n_links", stats["n_links"]).append_column(
        "root", stats["root"]
    )


def _compare_shards(shard_pair: pa.Table, settings: SearchSettings) -> pa.Table:
    """Return the link stats between two shards, or no rows if either shard is empty."""
    nodes = shard_pair.sort_by([("shard", "ascending"), ("position", "ascending")])
    accumulator = LinkAccumulator(nodes["id"].to_numpy(), nodes["copies"].to_numpy())
    shard_ids = nodes["shard"].to_numpy()
    if (split := np.count_nonzero(shard_ids == shard_ids[0])) < len(nodes):
        left_shard = _Shard(nodes[:split], settings)
        right_shard = _Shard(nodes[split:], settings)
        for left, right in _pairs_between(left_shard, right_shard):
            accumulator.add(left, right + split)
    return pa.table(accumulator.findings())


def _assign_representatives(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Map each id to its exact-duplicate representative. Only valid representatives keep a vector."""
    selected = embeddings.select(
        F.col(id_column).cast("long").alias("id"), vector_column
    )
    vectors = (
        selected.dropna(subset="id")
        .groupBy("id")
        .agg(F.min(vector_column).alias("vector"))
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_vector = F.when(
        is_finite & F.exists("vector", lambda x: x != 0), F.col("vector")
    )
    fingerprint = F.struct(
        F.xxhash64("vector").alias("high"),
        F.xxhash64(F.array_size("vector"), "vector").alias("low"),
        F.when(F.col("vector").isNull(), F.col("id")).alias("alone"),
    )
    fingerprinted = vectors.withColumn("vector", valid_vector).withColumn(
        "fingerprint", fingerprint
    )
    representative_vector = F.when(
        F.col("id") == F.col("representative"), F.col("vector")
    )
    return components.with_duplicate_stats(fingerprinted).withColumn(
        "vector", representative_vector
    )


def _compare_at_ring_offsets(
    index: DataFrame, n_shards: int, offsets: range, settings: SearchSettings
) -> DataFrame:
    """Compute link stats for all shard pairs separated by the given offsets on a ring."""
    offset = F.col("distance")
    target_shards = F.array("shard", F.pmod(F.col("shard") - offset, n_shards))
    replicated = index.withColumn("distance", F.explode(F.lit(list(offsets))))
    routed = replicated.withColumn("host", F.explode(target_shards))
    # Shards opposite each other on the ring would otherwise be compared twice.
    deduplicated = routed.filter((2 * offset < n_shards) | (F.col("host") < offset))
    with_pair_id = deduplicated.withColumn(
        "meeting", (offset - offsets.start) * n_shards + F.col("host")
    )
    shard_pairs = with_pair_id.repartitionById(len(offsets) * n_shards, "meeting")
    return shard_pairs.groupBy("meeting", "length").applyInArrow(
        lambda table: _compare_shards(table, settings), components.LINK_STATS_SCHEMA
    )


def _compute_link_stats(
    vectors: DataFrame, settings: SearchSettings, scratch: storage.ScratchSpace
) -> DataFrame:
    n_shards = max(
        settings.min_shards, math.ceil(vectors.count() / settings.shard_rows)
    )
    sharded = vectors.withColumns(
        {"shard": F.pmod(F.hash("id"), n_shards), "length": F.array_size("vector")}
    )
    shards = sharded.repartitionById(n_shards, "shard").groupBy("shard", "length")
    index_fields = "position bigint, links array<int>, n_links bigint, root bigint"
    schema = f"{sharded.schema.toNullable().toDDL()}, {index_fields}"
    indexed_shards = shards.applyInArrow(
        lambda table: _index_shard(table, settings), schema
    )
    index = scratch.materialize(indexed_shards)

    link_stats = [index.filter("n_links > 0").select("id", "n_links", "root")]
    graphs = index.drop("n_links", "root")
    offsets = range(1, n_shards // 2 + 1)
    for start in range(0, len(offsets), settings.guests_per_wave):
        wave_offsets = offsets[start : start + settings.guests_per_wave]
        link_stats.append(
            scratch.materialize(
                _compare_at_ring_offsets(graphs, n_shards, wave_offsets, settings)
            )
        )
    return reduce(DataFrame.unionByName, link_stats)


def find_near_duplicates(
    embeddings: DataFrame,
    settings: SearchSettings = SearchSettings(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return one row per integer id, with ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors found with cosine similarity at or above the threshold, in
    double precision. ``component_id`` is the minimum id in the connected component, and ``kept`` is
    true for the vector with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions never match. Rows with a null id are dropped, and rows with the
    same id are deduplicated by taking the minimum vector. Other columns are ignored.
    """
    with storage.ScratchSpace(embeddings.sparkSession, "embedding-dedup") as scratch:
        members = scratch.materialize(
            _assign_representatives(embeddings, id_column, vector_column)
        )
        vectors = members.dropna(subset="vector").select("id", "copies", "vector")
        clusters = components.assign_clusters(
            members, _compute_link_stats(vectors, settings, scratch), scratch
        )
    return clusters.select(
        F.col("id").alias(id_column),
        "n_links",
        F.col("class_id").alias("component_id"),
        (F.col("id") == F.col("class_id")).alias("kept"),
    )
