"""Mixes sources to target weights with hash-based sampling, using only DataFrame functions.

Each document has a deterministic ``draw``, a hash of its id. A source is repeated for as many full
epochs as its target allows, plus once more for documents whose draw is below a threshold. The
threshold comes from histograms of word counts by draw, refining only the boundary bucket, so
documents are never sorted. A larger budget only raises thresholds, so its mix is a superset of
every smaller one.

Thresholds are broadcast when there are few of them. Otherwise a salted join is used, so a skewed
source that holds most of the documents never ends up in a single task.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.llm import frames
from tonewatch.operators import ordering
from tonewatch.sources import storage

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RANDOM_BITS = 60
_BUCKET_BITS = 12

# There can be as many sources as web hosts, so they are ranked in this many name ranges.
_SOURCE_RANGES = 256


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(_WORD_PATTERN))).cast("long")


def _source_join_key() -> Column:
    """Return a non-null join key for ``source`` that sorts by code point with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute words per unit of weight, redistributing the excess of sources at their ``cap``."""
    rate, prev_n_capped = 0.0, -1
    while rate < math.inf:
        is_capped = F.col("cap") <= F.col("weight") * rate
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, F.col("cap")))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped:
            break
        rate = (
            (budget - capped_words) / uncapped_weight if uncapped_weight else math.inf
        )
        prev_n_capped = n_capped
    return rate


def _compute_targets(sources: DataFrame, share: float) -> DataFrame:
    """Compute each source's target as full ``epochs`` plus a remainder of ``missing`` words."""
    [total_words] = sources.agg(F.zeroifnull(F.sum("source_size"))).first()
    target = F.least(
        "cap", F.col("weight") * _words_per_weight(sources, share * total_words)
    )
    target_words = F.round(target).cast("long")
    source_size = F.nullifzero("source_size")
    return sources.withColumns(
        {
            "share": F.lit(float(share)),
            "target": target,
            "epochs": F.call_function("div", target_words, source_size),
            "missing": target_words % source_size,
        }
    )


def _find_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, scratch: storage.ScratchSpace
) -> DataFrame:
    """Find each target's threshold by refining the bucket where ``missing`` words are reached."""
    boundary = targets.select("share", "key", "missing", F.lit(0).alias("bucket"))
    running_total = F.sum("words").over(
        Window.partitionBy("share", "key").orderBy("bucket")
    )
    for shift in range(_RANDOM_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        prev_boundary = boundary.select("share", "key", "missing", "bucket")
        coarse = doc_sizes.withColumn(
            "bucket", F.shiftright("draw", shift + _BUCKET_BITS)
        )
        boundary_docs = frames.look_up(
            coarse, prev_boundary, ["key", "bucket"], "draw", reread=True
        )
        refined = boundary_docs.withColumn("bucket", F.shiftright("draw", shift))
        histogram = refined.groupBy("share", "key", "missing", "bucket").agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("first"),
            F.max("draw").alias("last"),
        )
        remainders = histogram.withColumn(
            "missing", F.col("missing") - running_total + F.col("words")
        )
        boundary = scratch.materialize(
            remainders.filter(F.col("missing").between(0, F.col("words") - 1))
        )
        if not boundary.filter(F.col("first") < F.col("last")).count():
            break
    include_boundary = (2 * F.col("missing") >= F.col("words")).cast("long")
    return boundary.select(
        "share", "key", (F.col("first") + include_boundary).alias("threshold")
    )


def _with_copy_counts(df: DataFrame, plan: DataFrame, has_words: Column) -> DataFrame:
    keyed_plan = plan.withColumn("key", _source_join_key()).drop("source")
    joined = frames.look_up(df, keyed_plan, "key", "draw", reread=True)
    copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long")
    return joined.withColumn("copies", F.when(has_words, copies).otherwise(0))


class SourceMixer:
    """Mixes documents that have an id, a ``source`` and a ``text``, computing word counts once.

    A null source is treated as its own source. Null or blank texts have no words and are never
    sampled. Rows are not deduplicated, and rows with the same id, including null, share a draw.
    """

    def __init__(
        self, documents: DataFrame, *, id_column: str = "doc_id", seed: int = 42
    ) -> None:
        self._documents = documents
        self._id_column = id_column
        self._draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), id_column), 64 - _RANDOM_BITS
        )
        doc_sizes = documents.select(
            id_column, "source", word_count("text").alias("size")
        )
        self._sized = storage.materialize(doc_sizes, "sizes").withColumns(
            {"key": _source_join_key(), "draw": self._draw}
        )
        source_sizes = self._sized.groupBy("key", "source").agg(
            F.sum("size").alias("source_size")
        )
        self._sources = storage.materialize(source_sizes, "sources")

    def repeating_weights(self, pattern: Sequence[float]) -> DataFrame:
        """Assign weights by cycling ``pattern`` over sources sorted by code point, nulls last."""
        sample = frames.bounded_sample(
            self._sources.select("key"), "key", _SOURCE_RANGES
        )
        range_bounds = F.lit([row.key for row in sample.collect()]).cast(
            "array<string>"
        )
        range_id = F.array_size(
            F.filter(range_bounds, lambda bound: bound <= F.col("key"))
        )
        bucketed = self._sources.withColumn(ordering.BLOCK, range_id)
        ranked = ordering.with_position(bucketed, [], ["key"])
        pattern_index = (F.col("position") % len(pattern)).cast("int")
        return ranked.select(
            "source", F.lit(list(pattern))[pattern_index].alias("weight")
        )

    def plan(
        self, weights: DataFrame, shares: Sequence[float] = (1.0,), max_epochs: int = 3
    ) -> DataFrame:
        """Build a sampling plan per source and ``share``, a budget as a fraction of all words.

        ``weights`` has ``source`` and ``weight`` columns. Sources without a positive, finite weight
        are excluded, and a source with several weights uses the largest. The budget is allocated by
        weight. Each ``target`` is capped at ``max_epochs`` times the ``source_size``, and the
        excess is redistributed. The sampled word count is within half a document of the target.
        """
        is_valid = (F.col("weight") > 0) & (F.col("weight") < math.inf)
        grouped_weights = weights.filter(is_valid).groupBy(
            _source_join_key().alias("key")
        )
        max_weights = grouped_weights.agg(
            F.max("weight").cast("double").alias("weight")
        )
        cap = F.when(F.col("weight").isNull(), 0).otherwise(
            max_epochs * F.col("source_size")
        )
        weighted = self._sources.join(max_weights, "key", "left").withColumn("cap", cap)
        with storage.ScratchSpace(weights.sparkSession, "mix") as scratch:
            sources = scratch.materialize(weighted)
            targets = reduce(
                DataFrame.unionByName,
                (_compute_targets(sources, share) for share in set(shares)),
            )
            thresholds = _find_thresholds(self._sized, targets, scratch)
            plan = targets.join(thresholds, ["share", "key"], "left").select(
                "share", "source", "source_size", "target", "epochs", "threshold"
            )
            return storage.materialize(plan.fillna(0), "mix-plan")

    def report(self, plan: DataFrame) -> DataFrame:
        """Return the ``copies`` and sampled word count (``taken``) per document and plan share."""
        with_copies = _with_copy_counts(self._sized, plan, F.col("size") > 0)
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        return with_copies.select(
            self._id_column,
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "source",
            "share",
        )

    def mix(self, plan: DataFrame, share: float = 1.0) -> DataFrame:
        """Sample and repeat documents according to the plan for ``share``, keeping all columns.

        Adds ``epoch``, the zero-based copy index, overwriting any existing column of that name.
        """
        keyed_docs = self._documents.select(
            F.struct("*").alias("document"),
            _source_join_key().alias("key"),
            self._draw.alias("draw"),
        )
        share_plan = plan.filter(F.col("share") == share)
        with_copies = _with_copy_counts(
            keyed_docs, share_plan, F.col("document.text").rlike(_WORD_PATTERN)
        )
        epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
        exploded = with_copies.select("document", F.explode(epochs).alias("epoch"))
        doc_with_epoch = F.col("document").withField("epoch", F.col("epoch"))
        return exploded.select(doc_with_epoch.alias("document")).select("document.*")
