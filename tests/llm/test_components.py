"""Tests for group totals and connected components on skewed data and worst-case graphs."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.helpers import expected_components, executed_plan
from tonewatch.llm import batches, components, frames
from tonewatch.sources import storage


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_component_root_is_lowest_reachable_node(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    expected = [root for root, _ in expected_components(range(20), edges).values()]
    assert components.find_component_roots(20, left, right).tolist() == expected


def test_connects_chains_stars_and_random_edges_across_partitions(
    spark, many_partitions
):
    rng = random.Random(1)
    chain = list(pairwise(rng.sample(range(-200, 0), 200)))
    star = [(5_000, leaf) for leaf in range(4_000, 6_000) if leaf != 5_000]
    random_edges = [tuple(rng.sample(range(1, 400), 2)) for _ in range(200)]
    edges = chain + star + random_edges + random_edges
    with storage.ScratchSpace(spark, "test") as scratch:
        edges_df = spark.createDataFrame(edges, "one bigint, other bigint")
        actual = components.connected_components(edges_df, scratch).collect()
    expected = expected_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, (root, _) in expected.items()
    )


def test_partition_count_scales_with_edge_count(spark):
    star_edges = spark.range(1_000).selectExpr("id", "id % 10 AS centre")
    with storage.ScratchSpace(spark, "test") as scratch:
        components_df = components.connected_components(
            star_edges, scratch, links_per_part=200
        )
        assert len(components_df.inputFiles()) == 5
        assert sorted(components_df.collect()) == star_edges.collect()


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, 0])
def test_lookup_handles_hot_key_with_broadcast_or_salted_join(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    skewed_df = spark.range(900).withColumn(
        "key", F.expr("if(id < 600, 0, nullif(id, 700))")
    )
    lookup_df = spark.range(1_600).selectExpr("id % 800 AS key", "id AS entry")
    joined_df = frames.look_up(skewed_df, lookup_df, "key", "id")
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key").collect()
    )
    assert ("_salt" in executed_plan(joined_df)) == (broadcast_bytes == 0)


def test_group_totals_handle_hot_key_without_window(spark, many_partitions):
    skewed_df = spark.range(3_000).withColumn("key", F.expr("if(id < 2000, 0, id)"))
    totals_df = frames.with_group_totals(skewed_df, "key", "id", {"size": F.count("*")})
    assert dict(totals_df.groupBy("size").count().collect()) == {2_000: 2_000, 1: 1_000}
    assert "Window" not in executed_plan(totals_df)


def test_broadcasts_only_below_size_threshold(spark, monkeypatch):
    df = spark.range(100).withColumn("name", F.lit("x" * 100))
    assert frames.broadcast_if_small(df) is not df
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 10_000)
    assert frames.broadcast_if_small(df) is df


def test_bounded_sample_is_independent_of_partitioning(spark):
    sample_a, sample_b = (
        frames.bounded_sample(spark.range(0, 9_000, 1, n), "id", 50) for n in (1, 5)
    )
    assert sample_a.count() == 50
    assert sample_a.collect() == sample_b.collect()


def test_rebatch_merges_groups_that_span_batches():
    input_batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [2, 3, 4])
    ]
    rebatched = [
        batch["key"].tolist() for batch in batches.rebatch_by_key(input_batches, "key")
    ]
    assert rebatched == [[1, 1, 1], [2, 2, 2, 3], [4]]


def test_ngrams_are_independent_of_window_boundaries():
    def get_last_text_ngrams(texts):
        chunks = batches.char_ngrams(texts, range(1, 5), 18)
        return sorted(
            np.concatenate(
                [hashes[row_ids == len(texts) - 1] for row_ids, hashes in chunks]
            )
        )

    text = "één tekst 🙂 over de grens"
    assert len(get_last_text_ngrams([text])) == 4 * len(text) - 6
    assert get_last_text_ngrams(["", "x" * 65_530, text]) == get_last_text_ngrams(
        [text]
    )
