"""Hierarchical navigable small-world (HNSW) index over one shard of unit vectors.

Follows Malkov and Yashunin (2018), with queries batched so that each step is vectorized in NumPy.
The vectors must be in random order, which allows each layer to be a prefix of them.
"""

import math
from typing import NamedTuple

import numpy as np

from tonewatch.llm import batches

NO_NODE = -1
MAX_CLOSE_NEIGHBOURS = 8

_LAYER_RATIO = 16
_UPPER_BEAM = 4
_EXPANDED_PER_STEP = 4
_CHUNK_ROWS = 256
_MAX_INSERT_BATCH_SIZE = 2048


def _chunks(count: int) -> list[slice]:
    return [slice(start, start + _CHUNK_ROWS) for start in range(0, count, _CHUNK_ROWS)]


def _cosines(vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's cosine similarity to the nodes in its row, or ``-inf`` for padding."""
    cosines = np.matmul(vectors.take(nodes, axis=0), queries[:, :, None])[:, :, 0]
    cosines[nodes == NO_NODE] = -np.inf
    return cosines


def _top_k_indices(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the ``k`` largest values in each row."""
    return np.arange(len(values))[:, None], np.argpartition(values, -k)[:, -k:]


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a beam search on one layer until every node in each query's beam has been expanded."""
    nodes = np.pad(
        entry_points,
        ((0, 0), (0, beam - entry_points.shape[1])),
        constant_values=NO_NODE,
    )
    cosines = _cosines(vectors, nodes, queries)
    pending = nodes != NO_NODE
    active = np.arange(len(queries))
    visited = np.zeros((len(queries), len(links) + 1), bool)
    visited[active[:, None], nodes] = True
    while len(active):
        rows = active[:, None]
        _, best = _top_k_indices(
            np.where(pending[active], cosines[active], -np.inf), _EXPANDED_PER_STEP
        )
        candidates = np.where(
            pending[rows, best][:, :, None], links[nodes[rows, best]], NO_NODE
        )
        pending[rows, best] = False
        for neighbours in candidates.swapaxes(0, 1):
            neighbours[visited[rows, neighbours]] = NO_NODE
            visited[rows, neighbours] = True
        candidates = candidates.reshape(len(active), -1)
        all_cosines = np.hstack(
            [cosines[active], _cosines(vectors, candidates, queries[active])]
        )
        top_k = _top_k_indices(all_cosines, beam)
        cosines[active] = all_cosines[top_k]
        nodes[active] = np.hstack([nodes[active], candidates])[top_k]
        pending[active] = np.hstack([pending[active], candidates != NO_NODE])[top_k]
        active = active[pending[active].any(axis=1)]
    return nodes


class Graph(NamedTuple):
    """Unit vectors and per-layer adjacency lists, top layer first and padded with ``NO_NODE``."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return each query's approximate nearest neighbours for the given beam width, unsorted."""
        beam_widths = [_UPPER_BEAM] * (len(self.layers) - 1) + [max(beam, _UPPER_BEAM)]
        neighbours = np.empty((len(queries), beam_widths[-1]), np.int32)
        for chunk in _chunks(len(queries)):
            query_batch = queries[chunk].astype(self.vectors.dtype)
            nodes = np.zeros((len(query_batch), 1), np.int32)
            for links, width in zip(self.layers, beam_widths, strict=True):
                nodes = _search_layer(self.vectors, links, query_batch, nodes, width)
            neighbours[chunk] = nodes
        return neighbours


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
) -> np.ndarray:
    """Select up to ``max_neighbours`` nearby candidates per node with the HNSW diversity heuristic.

    A candidate is pruned if it is closer to an already selected neighbour than to the node.
    """
    selected = np.full((len(nodes), max_neighbours), NO_NODE, np.int32)
    for chunk in _chunks(len(nodes)):
        candidate_ids = candidates[chunk]
        candidate_ids = candidate_ids[:, (candidate_ids != NO_NODE).any(axis=0)]
        rows = np.arange(len(candidate_ids))
        candidate_vectors = vectors.take(candidate_ids, axis=0)
        pairwise_cosines = candidate_vectors @ candidate_vectors.swapaxes(1, 2)
        scores = _cosines(vectors, candidate_ids, vectors[nodes[chunk]])
        for slot in range(max_neighbours):
            best = scores.argmax(axis=1)
            has_candidate = scores[rows, best] > -np.inf
            selected[chunk, slot] = np.where(
                has_candidate, candidate_ids[rows, best], NO_NODE
            )
            scores[pairwise_cosines[rows, best] > scores] = -np.inf
            scores[rows, best] = -np.inf
    return selected


def _add_reverse_links(
    vectors: np.ndarray, links: np.ndarray, new_nodes: np.ndarray
) -> None:
    """Link neighbours back to the new nodes, pruning adjacency lists that would overflow."""
    degree = links.shape[1]
    targets = links[new_nodes].ravel()
    sources = np.repeat(new_nodes, degree)
    order = np.argsort(targets, kind="stable")[np.count_nonzero(targets == NO_NODE) :]
    targets, sources = targets[order], sources[order]
    while len(targets):
        bounds = batches.run_bounds(targets)
        nodes = targets[bounds[:-1]]
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        slot = np.arange(len(targets)) - bounds[row]
        in_batch = slot < degree
        candidates = np.pad(
            links[nodes], ((0, 0), (0, degree)), constant_values=NO_NODE
        )
        candidates[row[in_batch], degree + slot[in_batch]] = sources[in_batch]
        candidates = np.sort(candidates)[:, ::-1]
        links[nodes] = candidates[:, :degree]
        lengths = (candidates != NO_NODE).sum(axis=1)
        overflow = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths <= degree) :
        ]
        links[nodes[overflow]] = _select_diverse_neighbours(
            vectors, nodes[overflow], candidates[overflow], degree
        )
        targets = targets[~in_batch]
        sources = sources[~in_batch]


def build_graph(
    unit_vectors: np.ndarray, degree: int, beam: int, close_threshold: float = math.inf
) -> Graph:
    """Build the graph by inserting vectors in order; each layer's first 1/16 forms the layer above.

    A vector is left unlinked if it already has ``MAX_CLOSE_NEIGHBOURS`` neighbours with a cosine
    similarity of at least ``close_threshold``. Otherwise a dense cluster would fill the beam of
    every nearby search and displace all other results.
    """
    vectors = unit_vectors.astype(np.float32)
    layer_sizes = [len(vectors)]
    while layer_sizes[0] >= 2 * _LAYER_RATIO:
        layer_sizes.insert(0, layer_sizes[0] // _LAYER_RATIO)
    links = np.full((len(vectors), degree), NO_NODE, np.int32)
    layers, offset = [], 1
    for size in layer_sizes:
        while offset < size:
            new_nodes = np.arange(
                offset, min(size, offset + min(offset // 4 + 1, _MAX_INSERT_BATCH_SIZE))
            )
            candidates = Graph(vectors, [*layers, links[:offset]]).search(
                vectors[new_nodes], beam
            )
            offset += len(new_nodes)
            cosines = [
                _cosines(vectors, candidates[chunk], vectors[new_nodes[chunk]])
                for chunk in _chunks(len(new_nodes))
            ]
            should_link = (np.vstack(cosines) >= close_threshold).sum(
                axis=1
            ) < MAX_CLOSE_NEIGHBOURS
            new_nodes, candidates = new_nodes[should_link], candidates[should_link]
            links[new_nodes, : degree // 2] = _select_diverse_neighbours(
                vectors, new_nodes, candidates, degree // 2
            )
            _add_reverse_links(vectors, links, new_nodes)
        layers.append(links[:size].copy())
    return Graph(vectors, layers)
