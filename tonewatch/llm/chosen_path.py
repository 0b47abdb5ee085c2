"""Finds candidate groups of similar texts with Chosen Path recursive bucketing.

Implements the similarity join of Christiani, Pagh and Sivertsen (2018). All texts start in one
bucket. Each bucket samples 1 / threshold sketch positions on average and, for each position, assigns
its texts to child buckets keyed by the token at that position. A pair at the threshold therefore
collides in one child on average, while less similar pairs separate quickly. Small buckets are
compared by brute force. Independent runs are added until a pair at the threshold is found with the
target probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm import batches, frames
from tonewatch.llm.components import find_component_roots
from tonewatch.llm.shingles import SKETCH_TOKENS, TOKEN_DTYPE
from tonewatch.sources import storage

# Number of splits between bucket size checks.
STRIDE = 4

_EXPECTED_DEPTH = 2 * STRIDE
_COHESION_POSITIONS = 48

# A bucket whose mean similarity reaches this fraction of the threshold gains little from splitting.
_DENSE_SHARE = 0.85

# Fraction of the false-negative budget reserved for pairs with unusually few matching sketch tokens.
_SKETCH_MISS_RATE = 0.1


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and recall settings for the join.

    ``target_recall`` holds for a pair exactly at the threshold; more similar pairs are missed far
    less often. Buckets of up to ``small_bucket`` texts are not split further.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.999
    small_bucket: int = 1024
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall < 1):
            raise ValueError(
                "the threshold must be in (0, 1] and the target recall in (0, 1)"
            )


class RecallModel:
    """Models the probability of finding a pair whose similarity equals the threshold."""

    def __init__(self, settings: JoinSettings) -> None:
        self._settings = settings
        match_counts = np.arange(SKETCH_TOKENS + 1)
        p = settings.threshold
        binomial_coeffs = np.array(
            [float(math.comb(SKETCH_TOKENS, k)) for k in match_counts]
        )
        pmf = (
            binomial_coeffs
            * p**match_counts
            * (1 - p) ** (SKETCH_TOKENS - match_counts)
        )
        miss_budget = _SKETCH_MISS_RATE * (1 - settings.target_recall)
        self.min_agreeing = int(np.searchsorted(np.cumsum(pmf), miss_budget))
        self._chance = pmf[self.min_agreeing :]
        self._agreement = match_counts[self.min_agreeing :] / SKETCH_TOKENS

    def _parted(self, depth: int) -> np.ndarray:
        """Return the probability of sharing no bucket after ``depth`` splits, per sketch match rate."""
        n_branches, extra_prob = divmod(1 / self._settings.threshold, 1)
        miss_prob = np.zeros_like(self._agreement)
        for _ in range(depth):
            branch_miss = 1 - self._agreement * (1 - miss_prob)
            miss_prob = branch_miss**n_branches * (
                1 - extra_prob + extra_prob * branch_miss
            )
        return miss_prob

    def recall(self, depths: Sequence[int]) -> float:
        """Return a lower bound on recall, given the maximum bucket depth of each run."""
        miss_prob = math.prod(
            map(self._parted, depths), start=np.ones_like(self._chance)
        )
        return float(self._chance @ (1 - miss_prob))

    def runs_missing(self, depths: Sequence[int]) -> int:
        """Return how many more runs at the current maximum depth the target recall requires."""
        planned_depths = list(depths)
        max_depth = max(depths, default=_EXPECTED_DEPTH)
        while self.recall(planned_depths) < self._settings.target_recall:
            planned_depths.append(max_depth)
        return len(planned_depths) - len(depths)


def _token_at(position: Column) -> Column:
    return F.col("sketch").substr(
        (position * TOKEN_DTYPE.itemsize + 1).cast("int"), F.lit(TOKEN_DTYPE.itemsize)
    )


def _split_buckets(nodes: DataFrame, threshold: float) -> DataFrame:
    """Assign each text to its child buckets. Sampled positions depend only on the bucket's ``path``."""
    uniform = F.pmod("path", 1 << 20) / (1 << 20)
    branches = F.sequence(F.lit(1), F.floor(1 / threshold + uniform).cast("int"))
    branch_hash = F.xxhash64("path", "branch")
    child_path = F.xxhash64(branch_hash, _token_at(F.pmod(branch_hash, SKETCH_TOKENS)))
    return (
        nodes.withColumn("branch", F.explode(branches))
        .withColumn("path", child_path)
        .drop("branch")
    )


def _cohesion() -> Column:
    """Estimate a bucket's mean pairwise similarity using only additive aggregates.

    Each token hashes to a sign, so the expected product of two texts' signs is their match
    probability, and the mean product over all pairs is the square of the mean sign.
    """
    signs = (
        F.signum(F.hash(_token_at(F.lit(position))))
        for position in range(_COHESION_POSITIONS)
    )
    squared_means = F.transform(F.array(*map(F.avg, signs)), lambda mean: mean * mean)
    return (
        F.aggregate(squared_means, F.lit(0.0), lambda acc, x: acc + x)
        / _COHESION_POSITIONS
    )


class _Leaves(NamedTuple):
    """Leaf bucket members and the depth reached by each run."""

    small: list[DataFrame]
    dense: list[DataFrame]
    depths: dict[int, int]


def _add_runs(
    leaves: _Leaves,
    n_runs: int,
    texts: DataFrame,
    settings: JoinSettings,
    scratch: storage.ScratchSpace,
) -> None:
    """Add ``n_runs`` runs, splitting their buckets together until each is small or dense."""
    active_runs = list(range(len(leaves.depths), len(leaves.depths) + n_runs))
    texts_by_run = texts.withColumn("run", F.explode(F.lit(active_runs)))
    nodes = texts_by_run.withColumn("path", F.xxhash64(F.lit(settings.seed), "run"))
    is_large = F.col("size") > settings.small_bucket
    is_dense = F.col("cohesion") >= _DENSE_SHARE * settings.threshold
    aggregates = {"size": F.count("*"), "group": F.min("id")}
    while active_runs:
        leaves.depths.update(
            {run: leaves.depths.get(run, 0) + STRIDE for run in active_runs}
        )
        for _ in range(STRIDE):
            nodes = _split_buckets(nodes, settings.threshold)
        # Most texts are in singleton buckets by now, so join sketches back only for the rest.
        assignments = nodes.select("run", "path", "id")
        collisions = frames.with_group_totals(
            assignments, "path", "id", aggregates, having=F.col("size") > 1
        )
        level = scratch.materialize(collisions.join(texts, "id"))
        leaves.small.append(level.filter(~is_large).select("path", "id", "sketch"))
        if not level.filter(is_large).count():
            return
        cohesion = (
            level.filter(is_large).groupBy("path").agg(_cohesion().alias("cohesion"))
        )
        cohesion_lookup = frames.broadcast_if_small(scratch.materialize(cohesion))
        large_buckets = level.filter(is_large).join(cohesion_lookup, "path")
        leaves.dense.append(large_buckets.filter(is_dense).select("id", "group"))
        nodes = large_buckets.filter(~is_dense).select("run", "path", "id", "sketch")
        [active_runs] = nodes.agg(F.collect_set("run")).first()


def _compare_sketches(members: pa.RecordBatch, min_matches: int) -> pa.RecordBatch:
    """Group the texts in each bucket into connected components by sketch similarity."""
    ids = members["id"].to_numpy()
    bounds = batches.run_bounds(members["path"].to_numpy())
    packed = b"".join(batches.to_python_strings(members["sketch"]))
    sketches = np.frombuffer(packed, TOKEN_DTYPE).reshape(-1, SKETCH_TOKENS)
    rows = np.arange(len(ids))
    bucket_end = np.repeat(bounds[1:], np.diff(bounds))
    root = rows.copy()
    for offset in range(1, np.diff(bounds).max()):
        rows = rows[rows + offset < bucket_end[rows]]
        unmerged = rows[root[rows] != root[rows + offset]]
        n_matches = (sketches[unmerged] == sketches[unmerged + offset]).sum(
            axis=1, dtype=np.uint8
        )
        similar = unmerged[n_matches >= min_matches]
        root = find_component_roots(len(ids), root[similar], root[similar + offset])[
            root
        ]
    has_match = np.bincount(root)[root] > 1
    return pa.record_batch({"id": ids[has_match], "group": ids[root[has_match]]})


def find_candidate_groups(
    texts: DataFrame, settings: JoinSettings, scratch: storage.ScratchSpace
) -> DataFrame:
    """Return ``id`` and ``group`` rows such that similar texts share at least one group.

    ``texts`` is a materialized DataFrame of ``id`` and ``sketch``. Each group is identified by its
    minimum id. The result may contain duplicate rows.
    """
    model = RecallModel(settings)
    leaves = _Leaves([], [], {})
    while n_runs := model.runs_missing(list(leaves.depths.values())):
        _add_runs(leaves, n_runs, texts, settings, scratch)
    min_matches = model.min_agreeing

    def compare_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_key(record_batches, "path"):
            yield _compare_sketches(batch, min_matches)

    small_buckets = reduce(DataFrame.unionByName, leaves.small).repartition("path")
    groups = small_buckets.sortWithinPartitions("path", "id").mapInArrow(
        compare_partition, "id bigint, group bigint"
    )
    return reduce(DataFrame.unionByName, leaves.dense, groups)
