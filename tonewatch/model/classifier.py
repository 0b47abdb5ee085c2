"""A fitted classifier and functions for scoring DataFrames with it.

Tokenizing and hashing run in the JVM. Only feature indices (``slots``) and term counts are sent to
Python, never the text. There is no shuffle, so the same functions work for batch and streaming.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.model.forest import MAX_NODES, Forest
from tonewatch.model.settings import MAX_FEATURES
from tonewatch.model.walk import (
    ForestTraversal,
    BroadcastTraversal,
    SparseRows,
    slice_batches,
)
from tonewatch.operators import features


@dataclass(frozen=True, eq=False)
class Classifier:
    """A fitted text classifier. ``model_id`` is set when it is loaded from a model store.

    The scoring methods return column expressions over ``slots`` and ``counts``, which are added by
    ``with_term_counts``.
    """

    stop_words: tuple[str, ...]
    idf: np.ndarray
    forest: Forest
    model_id: int | None = None

    def __post_init__(self) -> None:
        if self.num_features > MAX_FEATURES or len(self.forest.slot) > MAX_NODES:
            raise ValueError("it is too large to broadcast")
        if not self.num_features or not np.isfinite(self.idf).all():
            raise ValueError("its slot weights are missing or not finite")
        if self.forest.slot.max() >= self.num_features:
            raise ValueError("a tree tests a slot that has no weight")

    @property
    def num_features(self) -> int:
        """The number of hashed features."""
        return len(self.idf)

    def with_term_counts(self, rows: DataFrame, text: str = "content") -> DataFrame:
        """Add ``slots`` and ``counts`` using this model's text settings."""
        return features.with_term_counts(rows, self.stop_words, self.num_features, text)

    def probability(self) -> Column:
        """Return the toxic probability: the toxic fraction of the row's leaf, averaged over trees."""
        return self._walk(
            "double",
            lambda traversal, rows: pa.array(traversal.tree_scores(rows).mean(1)),
        )

    def probabilities_by_size(self, sizes: Sequence[int]) -> Column:
        """Return an array with one probability per size, using the trees with ``tree_no < size``."""
        tree_masks = [self.forest.tree_no < size for size in sizes]

        def compute_mean_scores(
            traversal: ForestTraversal, rows: SparseRows
        ) -> pa.Array:
            scores = traversal.tree_scores(rows)
            scores_by_size = np.column_stack(
                [scores[:, mask].mean(1) for mask in tree_masks]
            )
            offsets = np.arange(rows.n_rows + 1) * len(tree_masks)
            return pa.ListArray.from_arrays(offsets, scores_by_size.ravel())

        return self._walk("array<double>", compute_mean_scores)

    def explanation(self) -> Column:
        """Return a struct of the toxic probability (``score``) and its feature ``contributions``.

        Both come from a single traversal. The contributions are aligned with ``slots`` and give the
        change in score attributed to each feature.
        """

        def explain(traversal: ForestTraversal, rows: SparseRows) -> pa.Array:
            scores, contributions = traversal.explain(rows)
            by_row = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(rows.lengths)), contributions
            )
            fields = [pa.array(scores), by_row]
            return pa.StructArray.from_arrays(fields, ["score", "contributions"])

        return self._walk(
            "struct<score: double, contributions: array<double>>", explain
        )

    @cached_property
    def _broadcast(self) -> Broadcast:
        return SparkContext.getOrCreate().broadcast((self.forest._asdict(), self.idf))

    def shared_walk(self) -> BroadcastTraversal:
        """Return a handle to the model for use inside tasks.

        The model is broadcast once, and its size is validated in ``__post_init__``.
        """
        return BroadcastTraversal(self._broadcast)

    def _walk(
        self,
        result_type: str,
        predict: Callable[[ForestTraversal, SparseRows], pa.Array],
    ) -> Column:
        traversal = self.shared_walk()

        @F.arrow_udf(result_type)
        def traverse_forest(slots: pa.Array, counts: pa.Array) -> pa.Array:
            chunks = slice_batches(
                [pa.record_batch({"slots": slots, "counts": counts})], "slots"
            )
            results = [
                predict(traversal.get(), SparseRows(*chunk.columns)) for chunk in chunks
            ]
            return pa.concat_arrays(
                results or [predict(traversal.get(), SparseRows(slots, counts))]
            )

        # Mark the UDF nondeterministic so Catalyst does not copy it into a filter and score every
        # row twice.
        return traverse_forest.asNondeterministic()("slots", "counts")


def _group_by_text_settings(
    classifiers: Mapping[Hashable, Classifier],
) -> dict[tuple, dict]:
    """Group classifiers by stop words and feature count so each group can share term counts."""
    groups = defaultdict(dict)
    for name, classifier in classifiers.items():
        groups[classifier.stop_words, classifier.num_features][name] = classifier
    return groups


def with_scores(
    rows: DataFrame, classifiers: Mapping[str, Classifier], text: str = "content"
) -> DataFrame:
    """Add a toxic probability column for each named classifier. Null text gets a null score."""
    rows = rows.withColumn("_has_text", F.col(text).isNotNull())
    for text_settings, group in _group_by_text_settings(classifiers).items():
        scores = {
            name: F.when(F.col("_has_text"), group[name].probability())
            for name in group
        }
        term_counts_df = features.with_term_counts(rows, *text_settings, text)
        rows = term_counts_df.withColumns(scores).drop("slots", "counts")
    return rows.drop("_has_text")


def with_score(
    rows: DataFrame, classifier: Classifier, text: str = "content"
) -> DataFrame:
    """Add ``score``, the unrounded toxic probability of ``text``. Null text gets a null score."""
    return with_scores(rows, {"score": classifier}, text)


def _selected_model_probability(
    classifiers: Mapping[int, Classifier], model_key_col: str
) -> Column:
    traversals = {
        key: classifier.shared_walk() for key, classifier in classifiers.items()
    }

    @F.arrow_udf("double")
    def traverse_selected_forest(
        model_keys: pa.Array, slots: pa.Array, counts: pa.Array
    ) -> pa.Array:
        scores = np.full(len(model_keys), np.nan)
        batch = pa.record_batch(
            {"row": np.arange(len(slots)), "slots": slots, "counts": counts}
        )
        for key in traversals.keys() & model_keys.unique().to_pylist():
            for chunk in slice_batches(
                [batch.filter(pc.equal(model_keys, key))], "slots"
            ):
                rows = SparseRows(chunk["slots"], chunk["counts"])
                scores[chunk["row"].to_numpy()] = (
                    traversals[key].get().tree_scores(rows).mean(1)
                )
        return pa.array(scores)

    return traverse_selected_forest.asNondeterministic()(
        model_key_col, "slots", "counts"
    )


def with_selected_model_score(
    rows: DataFrame, classifiers: Mapping[int, Classifier], model_key_col: str
) -> DataFrame:
    """Add ``score`` in a single pass, using the classifier selected by each row's ``model_key_col``.

    The score is null if ``content`` is null or no classifier matches the key.
    """
    rows = rows.withColumn("score", F.lit(None).cast("double"))
    for text_settings, group in _group_by_text_settings(classifiers).items():
        text = F.when(F.col(model_key_col).isin(*group), F.col("content"))
        term_counts_df = features.with_term_counts(
            rows.withColumn("_text", text), *text_settings, "_text"
        )
        score = F.when(
            F.col("_text").isNotNull(),
            _selected_model_probability(group, model_key_col),
        )
        rows = term_counts_df.withColumn(
            "score", score.otherwise(F.col("score"))
        ).select(rows.columns)
    return rows
