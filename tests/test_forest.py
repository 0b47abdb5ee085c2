"""Test tree traversal against a dense brute-force reference, plus model selection and batching."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force, made_up
from tests.comparing import sorted_rows
from tonewatch.model import classifier
from tonewatch.model.classifier import with_selected_model_score, with_score
from tonewatch.model.forest import LEAF, Forest
from tonewatch.model.walk import ForestTraversal, SparseRows


def sparse_columns(counts):
    indices = [np.flatnonzero(row).tolist() for row in counts]
    values = [row[row > 0].tolist() for row in counts]
    return [pa.array(column, pa.list_(pa.int32())) for column in (indices, values)]


def make_random_forest(rng, feature_indices):
    forest = Forest.of_roots(*np.full((2, rng.integers(1, 6)), 1000.0))
    for _ in range(rng.integers(6)):
        leaves = np.flatnonzero(
            (forest.slot == LEAF) & (rng.random(len(forest.slot)) < 0.7)
        )
        right_fractions = rng.uniform(0.1, 0.9, (2, len(leaves)))
        forest = forest.split(
            leaves,
            rng.choice(feature_indices, len(leaves)),
            rng.choice([-1.0, 0.0, 1.0, 2.5], len(leaves)),
            forest.normal[leaves] * right_fractions[0],
            forest.toxic[leaves] * right_fractions[1],
        )
    return forest


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(0, 2**32))
def test_traversal_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    # Feature indices that are 256 apart collide in the traversal's filter.
    feature_indices = [0, 1, 2, 256, 257, 512]
    forest = make_random_forest(rng, feature_indices)
    idf = rng.choice([-1.0, 0.0, 1.0, 1.25], 513)
    counts = np.zeros((rng.integers(1, 9), 513), dtype=int)
    counts[:, feature_indices] = rng.choice(
        [0, 0, 0, 1, 2], (len(counts), len(feature_indices))
    )

    traversal = ForestTraversal(forest._asdict(), idf)
    rows = SparseRows(*sparse_columns(counts))
    leaves = traversal.leaves(rows)
    contribution_sums = np.zeros(counts.shape)
    for row, row_counts in enumerate(counts):
        for tree, root in enumerate(forest.root):
            nodes = brute_force.path(forest, root, row_counts * idf)
            assert leaves[row, tree] == nodes[-1]
            np.add.at(
                contribution_sums[row],
                forest.slot[nodes[:-1]],
                np.diff(traversal.toxic_share[nodes]),
            )
    expected = contribution_sums[counts > 0] / len(forest.root)
    scores, contributions = traversal.explain(rows)
    np.testing.assert_allclose(contributions, expected, atol=1e-12)
    np.testing.assert_array_equal(scores, traversal.tree_scores(rows).mean(1))


def weighted_impurity(weights, labels):
    toxic, total = weights @ labels, weights.sum()
    return toxic * (total - toxic) / total if total else 0.0


def test_per_row_model_selection_supports_different_feature_counts(spark):
    models = {
        1: made_up.make_keyword_model("grr"),
        2: made_up.make_keyword_model("boo", num_features=77),
    }
    rows = [
        (1, "grr"),
        (1, "boo"),
        (2, "grr"),
        (2, "boo"),
        (2, None),
        (3, "grr"),
        (None, "grr"),
    ]
    texts = made_up.make_df(spark, "pick int, content string", rows)
    scored = with_selected_model_score(texts, models, "pick")
    scores = {row[:2]: row[2] for row in sorted_rows(scored)}
    assert [scores[row] for row in rows] == [0.9, 0.2, 0.2, 0.9, None, None, None]


def long_texts(spark):
    """Create synthetic 500-word documents that Spark passes to Python in a single batch."""
    words_expr = "transform(sequence(1, 500), n -> concat('w', n * (id % 7 + 1)))"
    return spark.range(0, 400, numPartitions=1).selectExpr(
        "id AS comment_id",
        f"array_join({words_expr}, ' ') AS content",
        "int(id % 7 < 3) AS label",
    )


def limit_batch_entries():
    def make_sparse_rows(indices, counts):
        if len(indices.flatten()) > 1 << 16:
            raise ValueError("too many entries are walked at once")
        return SparseRows(indices, counts)

    return make_sparse_rows


def test_long_texts_are_scored_in_bounded_batches(spark, monkeypatch):
    model = made_up.make_keyword_model("w1", 1 << 20)
    texts = long_texts(spark)
    monkeypatch.setattr(classifier, "SparseRows", limit_batch_entries())
    selected_scores = with_selected_model_score(
        texts.withColumn("pick", F.lit(1)), {1: model}, "pick"
    )
    for scored in (with_score(texts, model), selected_scores):
        scores = dict(scored.select("comment_id", "score").collect())
        assert scores == {n: 0.2 if n % 7 else 0.9 for n in range(400)}
