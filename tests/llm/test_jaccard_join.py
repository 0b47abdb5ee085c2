"""Test the Chosen Path similarity join against brute-force all-pairs Jaccard similarity."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import (
    expected_components,
    random_words,
    with_conflicting_columns,
)
from tonewatch.llm import jaccard_join, shingles, tiles
from tonewatch.llm.chosen_path import JoinSettings, RecallModel
from tonewatch.llm.jaccard_join import drop_near_duplicates, similar_documents

SCHEMA = "doc_id bigint, text string"


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(texts):
    vocab = {}
    id_sets = [
        {vocab.setdefault(shingle, len(vocab)) for shingle in shingle_set(text)}
        for text in texts
    ]
    bitsets = {
        doc_id: sum(1 << bit for bit in ids)
        for doc_id, ids in enumerate(id_sets)
        if ids
    }

    def is_similar(left, right):
        return 5 * (left & right).bit_count() >= 4 * (left | right).bit_count()

    edges = [
        (a, b)
        for a, b in combinations(bitsets, 2)
        if is_similar(bitsets[a], bitsets[b])
    ]
    return expected_components(range(len(texts)), edges)


def replace_random_words(words, count, rng):
    indices = rng.sample(range(len(words)), count)
    return [
        f"x{rng.random()}" if i in indices else word for i, word in enumerate(words)
    ]


@pytest.mark.parametrize("small_bucket", [1024, 24])
def test_clusters_chains_and_shared_passages_match_brute_force(
    spark, many_partitions, small_bucket
):
    rng = random.Random(6)
    long_text = random_words("chain", 600)
    groups = [
        [
            replace_random_words(random_words("crowd", 150), rng.randint(1, 3), rng)
            for _ in range(300)
        ],
        [random_words("crowd", 150)] * 40,
        [long_text[start : start + 100] for start in range(0, 500, 8)],
        [random_words("passage", 60) + random_words(seed, 40) for seed in range(150)],
        [
            random_words(seed, length)
            for seed in range(200, 240)
            for length in (54, 44, 43)
        ],
    ]
    texts = [" ".join(words) for group in groups for words in group]
    rng.shuffle(texts)
    documents = spark.createDataFrame(enumerate(texts), SCHEMA)
    actual = similar_documents(
        documents, JoinSettings(small_bucket=small_bucket)
    ).collect()
    assert {
        row.doc_id: (row.class_id, row.n_links) for row in actual
    } == brute_force_clusters(texts)


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record an upper bound on the number of pairs compared in each pass over the tiles."""
    counts, original_in_tiles = [], tiles._in_tiles

    def spy_in_tiles(df):
        tiled = original_in_tiles(df)
        tile_shapes = tiled.groupBy("tile").agg(
            F.count_if(F.col("block") <= F.col("partner")),
            F.count_if(F.col("block") >= F.col("partner")),
        )
        counts.append(
            sum(n_rows * n_cols for _, n_rows, n_cols in tile_shapes.collect())
        )
        return tiled

    monkeypatch.setattr(tiles, "_in_tiles", spy_in_tiles)
    return counts


def test_counts_edges_in_tight_cluster_without_all_pairs_comparison(
    spark, compared_pairs
):
    rng = random.Random(7)
    words = random_words("crowd", 400)
    texts = [
        " ".join(replace_random_words(words, count, rng))
        for count in [1] * 500 + [7, 8, 9]
    ]
    actual = similar_documents(
        spark.createDataFrame(enumerate(texts + texts[:9]), SCHEMA)
    ).collect()
    assert {row.doc_id: row[1:] for row in actual} == brute_force_clusters(
        texts + texts[:9]
    )
    assert sum(compared_pairs) <= 5 * len(texts)


def test_deduplicates_loose_cluster_without_all_pairs_comparison(spark, compared_pairs):
    rng = random.Random(8)
    words = random_words("crowd", 100)
    texts = [
        " ".join(replace_random_words(words, count, rng))
        for count in [1] * 500 + [2, 3, 4]
    ]
    deduped = drop_near_duplicates(
        spark.createDataFrame(enumerate(texts), SCHEMA)
    ).collect()
    assert {row.doc_id for row in deduped} == {
        cluster_id for cluster_id, _ in brute_force_clusters(texts).values()
    }
    assert sum(compared_pairs) <= 5 * len(texts)


def test_pair_in_multiple_groups_is_counted_once(spark, monkeypatch):
    rng = random.Random(9)
    words = random_words("crowd", 250)
    texts = [
        " ".join(replace_random_words(words, rng.choice([1, 1, 2, 4]), rng))
        for _ in range(400)
    ]
    # Each group omits a different third of the IDs, so every pair shares a group and some share two.
    ids = range(len(texts))
    memberships = [
        (i, group, rng.randrange(9))
        for i in ids
        for group in range(3)
        if i % 3 != group
    ]
    groups = spark.createDataFrame(
        memberships, "id bigint, group bigint, n_buckets bigint"
    )
    monkeypatch.setattr(
        jaccard_join, "_merged_groups", lambda candidates, scratch: groups
    )
    actual = similar_documents(
        spark.createDataFrame(enumerate(texts), SCHEMA)
    ).collect()
    assert {row.doc_id: row[1:] for row in actual} == brute_force_clusters(texts)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words("long", 250_000))
    texts = [
        None,
        None,
        "",
        "",
        " \n",
        "Two words",
        "two\t WORDS ",
        "words two",
        long_text,
    ]
    texts += [f"{long_text} and more", long_text[: len(long_text) // 2]]
    rows = [*enumerate(texts), (5, "Two words"), (8, None), (None, "two words")]
    documents = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    expected = [
        (doc_id, *cluster_info)
        for doc_id, cluster_info in brute_force_clusters(texts).items()
    ]
    assert sorted(similar_documents(documents).collect()) == expected
    deduped = drop_near_duplicates(documents)
    assert deduped.columns == documents.columns
    assert {row.doc_id for row in deduped.collect()} == {*range(11), None} - {6, 9}


def test_minhash_agreement_estimates_jaccard_similarity():
    texts = [
        " ".join(random_words(seed, length))
        for seed in range(300)
        for length in (104, 84)
    ]
    sketches = shingles.minhash_sketches(
        shingles.compute_shingles(pa.array(texts), 5), seed=1
    )
    agreement = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.2)


def test_required_runs_increase_with_depth_and_target_recall():
    model = RecallModel(JoinSettings())
    planned_runs = model.runs_missing([])
    assert model.runs_missing([4] * planned_runs) == 0
    assert model.runs_missing([20] * planned_runs) > 0
    assert RecallModel(JoinSettings(target_recall=0.9)).runs_missing([]) < planned_runs
