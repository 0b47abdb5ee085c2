"""Detects benchmark contamination in a corpus with spaced seeds, using only DataFrame functions.

A document *overlaps* a benchmark item if, when the two are aligned at some shift, a window of words
has only a few mismatches. A mask such as ``111010111`` hashes the words at its 1 positions and
ignores the rest. The masks are chosen so that at least one avoids all mismatches, wherever they
fall in the window. Joining on the hashes therefore finds every overlap, and each hit is then
verified by comparing the surrounding words.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm import frames
from tonewatch.sources import bloom, storage

MAX_BROADCAST_SEEDS = 4_000_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Hits in the same item segment of this many words are verified together, regardless of item length.
_SEGMENT_LENGTH = 32


@dataclass(frozen=True)
class SeedSettings:
    """Defines an overlap as a ``window`` of words with at most ``substitutions`` mismatches.

    Items too short for that must match in full. Items with fewer than ``min_item_words`` words are
    indistinguishable from ordinary text and are ignored. Masks that could miss an overlap are
    rejected.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self) -> None:
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError("no mask fits into the shortest item")
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window that differs at {mismatches}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The word offsets hashed by each mask."""
        trimmed = (mask.strip("0") for mask in self.masks)
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in trimmed
        ]


def _word_hashes(text_column: str) -> Column:
    words = F.regexp_extract_all(F.lower(text_column), F.lit(_WORD_PATTERN), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _explode_seeds(
    df: DataFrame, settings: SeedSettings, position_column: str
) -> DataFrame:
    """Explode ``words`` into one row per position and mask, with the hash in ``seed``."""
    last_start = (
        F.array_size("words") - min(offsets[-1] for offsets in settings.offsets) - 1
    )
    exploded = df.withColumn(
        position_column,
        F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
    )
    seeds = [
        F.xxhash64(
            F.lit(mask_id),
            *(F.get("words", F.col(position_column) + offset) for offset in offsets),
        )
        for mask_id, offsets in enumerate(settings.offsets)
    ]
    return exploded.withColumn("seed", F.explode(F.array(*seeds)))


def _find_seed_hits(
    texts: DataFrame, item_seeds: DataFrame, settings: SeedSettings, can_broadcast: bool
) -> DataFrame:
    """Return the document's ``words`` and ``shift`` for each item segment (``stretch``) it hits."""
    words = _word_hashes("text").alias("words")
    seeds = _explode_seeds(texts.select("id", words), settings, "at")
    alignment = [
        (F.col("at") - F.col("item_at")).alias("shift"),
        (F.col("item_at") - F.col("item_at") % _SEGMENT_LENGTH).alias("stretch"),
    ]
    if can_broadcast:
        joined = seeds.join(F.broadcast(item_seeds), "seed")
        return joined.select("id", "item_key", *alignment, "words")
    candidates = bloom.apply_bloom_filter(
        seeds.drop("words"), item_seeds.select("seed")
    )
    joined = frames.look_up(candidates, item_seeds, "seed", "id")
    hits = storage.materialize(
        joined.select("id", "item_key", *alignment).distinct(), "seed-hits"
    )
    return texts.join(frames.broadcast_if_small(hits), "id").select(
        *hits.columns, words
    )


def _extract_hit_context(hits: DataFrame, settings: SeedSettings) -> DataFrame:
    """Extract the document words aligned with each matched segment, plus a margin on each side."""
    margin = settings.window - 1
    start = F.greatest(F.col("stretch") - margin, F.lit(0), -F.col("shift"))
    length = F.col("stretch") + _SEGMENT_LENGTH + margin - start
    context_words = F.slice("words", start + F.col("shift") + 1, length)
    contexts = hits.select(
        "id", "item_key", "shift", start.alias("start"), context_words.alias("beside")
    )
    return contexts.distinct()


def _verify_overlaps(contexts: DataFrame, settings: SeedSettings) -> DataFrame:
    """Add the first and last matching word positions of the qualifying windows, or nulls if none."""
    item_words = F.slice("words", F.col("start") + 1, F.array_size("beside"))
    matches = F.zip_with(
        "beside", item_words, lambda doc_word, item_word: doc_word == item_word
    )
    match_positions = F.array_compact(
        F.transform(matches, lambda is_match, i: F.when(is_match, i))
    )
    min_matches = F.least(
        F.array_size("words"), F.lit(settings.window - settings.substitutions)
    )

    def get_window_bounds(first: Column, index: Column) -> Column:
        last = F.get("places", index + min_matches - 1)
        return F.when(last - first < settings.window, F.array(first, last))

    bounds = F.flatten(F.array_compact(F.transform("places", get_window_bounds)))
    doc_offset = F.col("start") + F.col("shift")
    return contexts.withColumn("places", match_positions).withColumns(
        {
            "first_word": doc_offset + F.array_min(bounds),
            "last_word": doc_offset + F.array_max(bounds),
        }
    )


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SeedSettings = SeedSettings(),
    *,
    id_column: str = "doc_id",
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return each overlap's document id, ``item_id``, ``first_word``, ``last_word`` and ``shift``.

    The full ``text`` is tokenized into lowercase runs of letters and digits, indexed from 0. Subtract
    ``shift`` to get a word's position in the item. Null and empty texts never match, duplicate rows
    count once, documents with a null id are dropped, and other columns are ignored.

    A benchmark of up to ``max_broadcast_seeds`` seeds is broadcast, so the corpus is scanned once
    without a shuffle. For a larger benchmark, only a fixed-size Bloom filter is broadcast, and the
    seeds that pass it go through a salted join. Both strategies return the same overlaps.
    """
    tokenized = benchmark.select("item_id", _word_hashes("text").alias("words"))
    valid_items = tokenized.filter(
        F.array_size("words") >= settings.min_item_words
    ).distinct()
    items = storage.materialize(
        valid_items.withColumn("item_key", F.xxhash64("words")), "benchmark"
    )
    distinct_texts = items.select("item_key", "words").distinct()
    seeds = _explode_seeds(distinct_texts, settings, "item_at").drop("words")
    item_seeds = storage.materialize(seeds, "benchmark-seeds")

    texts = documents.select(F.col(id_column).alias("id"), "text").dropna(subset="id")
    can_broadcast = item_seeds.count() <= max_broadcast_seeds
    contexts = _extract_hit_context(
        _find_seed_hits(texts, item_seeds, settings, can_broadcast), settings
    )
    segments = _verify_overlaps(
        frames.look_up(contexts, items, "item_key", "id"), settings
    )
    overlaps = segments.groupBy(F.col("id").alias(id_column), "item_id", "shift").agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")
    )
    verified = overlaps.dropna(subset="first_word")
    return verified.select(id_column, "item_id", "first_word", "last_word", "shift")


def contamination_report(
    documents: DataFrame, overlaps: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and ``longest_overlap`` for each row of ``documents``."""
    length = F.col("last_word") - F.col("first_word") + 1
    by_item = overlaps.groupBy(id_column, "item_id").agg(F.max(length).alias("length"))
    by_document = by_item.groupBy(id_column).agg(
        F.count("*").alias("n_items"), F.max("length").alias("length")
    )
    joined = documents.select(id_column).join(by_document, id_column, "left")
    return joined.select(
        id_column,
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("length").cast("long").alias("longest_overlap"),
    )


def drop_contaminated(
    documents: DataFrame, overlaps: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Drop documents whose id appears in ``overlaps``, preserving all columns."""
    return frames.exclude_ids(documents, overlaps.select(id_column).distinct())
