"""Tests for HNSW search and duplicate clustering against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.helpers import expected_components, with_conflicting_columns
from tonewatch.llm import hnsw
from tonewatch.llm.embedding_dedup import SearchSettings, find_near_duplicates

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def deduplicate(spark, vectors, settings=SearchSettings()):
    result_df = find_near_duplicates(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA), settings
    )
    edges = np.argwhere(np.triu(vectors @ vectors.T >= 0.95, 1)).tolist()
    actual = {
        row.vec_id: (row.component_id, row.n_links) for row in result_df.collect()
    }
    return actual, expected_components(range(len(vectors)), edges)


def test_wider_beam_improves_recall():
    rng = np.random.default_rng(0)
    vectors = normalize(rng.standard_normal((3_000, 48)))
    graph = hnsw.build_graph(vectors, 16, 32)
    queries = rotate_vectors(vectors[-300:], 0.95, rng)
    assert [len(layer) for layer in graph.layers] == [11, 187, 3_000]
    expected_ids = np.arange(2_700, 3_000)[:, None]
    narrow_recall, wide_recall = (
        (graph.search(queries, beam) == expected_ids).sum() / 300 for beam in (4, 128)
    )
    assert narrow_recall < wide_recall
    assert wide_recall >= 0.97


def test_handles_pairs_chains_exact_duplicates_and_large_cluster(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.standard_normal((1_400, 64)))
    neighbours = rotate_vectors(base_vectors[:100], 0.951, rng)
    vector_groups = [
        base_vectors,
        neighbours,
        rotate_vectors(neighbours[:50], 0.96, rng),
        rotate_vectors(base_vectors[100:200], 0.949, rng),
        np.repeat(neighbours[:3], 40, axis=0),
        rotate_vectors(np.repeat(base_vectors[300:301], 900, axis=0), 0.976, rng),
    ]
    actual, expected = deduplicate(spark, rng.permutation(np.vstack(vector_groups)))
    assert actual == expected


@pytest.mark.parametrize(("n_shards", "guests"), [(1, 2), (5, 1), (6, 2)])
def test_compares_each_shard_pair_exactly_once(spark, n_shards, guests):
    rng = np.random.default_rng(3)
    centres = normalize(rng.standard_normal((60, 32)))
    vectors = rotate_vectors(np.repeat(centres, 5, axis=0), 0.99, rng)
    settings = SearchSettings(min_shards=n_shards, guests_per_wave=guests)
    actual, expected = deduplicate(spark, vectors, settings)
    assert actual == expected


def test_recall_audit_compensates_for_low_quality_index(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize(rng.standard_normal((1_500, 64)))
    low_recall_settings = SearchSettings(
        min_shards=2, degree=8, build_beam=8, first_beam=4
    )
    vectors = np.vstack([base_vectors, rotate_vectors(base_vectors[:500], 0.955, rng)])
    actual, expected = deduplicate(spark, vectors, low_recall_settings)
    assert all(actual[vec_id][1] <= expected[vec_id][1] for vec_id in expected)
    assert sum(n_links for _, n_links in actual.values()) >= 0.95 * 1_000


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors + invalid_vectors, start=10),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
        (4, [1.0, 1.0, 0.0]),
        (5, [-2.0]),
        (6, [-3.0]),
        (None, [1.0, 1.0]),
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert sorted(result_df.collect()) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 22)),
    ]
