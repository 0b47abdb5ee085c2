"""Exact pairwise comparison of texts within groups, split into tasks of bounded size.

Each group is partitioned into blocks, and a pair of blocks forms a *tile*. Members that need not be
compared with each other are *passive*. They are assigned to separate blocks that are never paired
with each other, so the cost is the group size times the number of active members. Each tile emits a
link count and a component root per member, so no stage materializes one row per pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm import batches, components, frames, shingles
from tonewatch.sources import storage

# More blocks increase parallelism, but each one replicates the group again. Beyond the target
# count, blocks are added only to bound memory per tile.
MIN_BLOCK_ROWS = 128
_TARGET_BLOCKS = 16
_MAX_BLOCK_ROWS = 2048
_MAX_BLOCK_SHINGLES = 1 << 20


def _block_count(among: Column) -> Column:
    return F.greatest(
        F.least(F.ceil(F.count_if(among) / MIN_BLOCK_ROWS), F.lit(_TARGET_BLOCKS)),
        F.ceil(F.count_if(among) / _MAX_BLOCK_ROWS),
        F.ceil(F.sum(F.when(among, F.col("n_shingles"))) / _MAX_BLOCK_SHINGLES),
    )


def _assign_blocks(memberships: DataFrame, is_passive: Column) -> DataFrame:
    """Return each id's ``groups``, largest first, with its block and partner block count in each."""
    totals = {
        "n_active": _block_count(~is_passive),
        "n_passive": _block_count(is_passive),
    }
    with_block_counts = frames.with_group_totals(memberships, "group", "id", totals)
    n_active = F.col("n_active")
    n_passive = F.col("n_passive")
    id_hash = F.xxhash64("id")
    passive_block = n_active + F.pmod(id_hash, n_passive)
    active_block = F.pmod(id_hash, n_active)
    assignment = F.struct(
        "size",
        "group",
        F.when(is_passive, passive_block).otherwise(active_block).alias("block"),
        F.when(is_passive, n_active).otherwise(n_active + n_passive).alias("reach"),
    )
    ranked = F.sort_array(F.collect_list(assignment), asc=False)
    return with_block_counts.groupBy("id").agg(
        ranked.group.alias("groups"),
        ranked.block.alias("blocks"),
        ranked.reach.alias("reaches"),
    )


def _in_tiles(seated: DataFrame) -> DataFrame:
    """Replicate each text to its blocks' tiles and distribute a group's tiles across partitions."""
    n_tasks = frames.get_shuffle_partitions(seated)
    n_partners = F.get("reaches", "rank")
    replicated = seated.select(
        "*", F.posexplode("groups").alias("rank", "group")
    ).select(
        "id",
        "copies",
        "text",
        "group",
        F.slice("groups", 1, F.col("rank")).alias("earlier_groups"),
        F.get("blocks", "rank").alias("block"),
        F.explode(F.when(n_partners > 0, F.sequence(F.lit(0), n_partners - 1))).alias(
            "partner"
        ),
    )
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    task = F.pmod(
        F.hash("group") + F.shiftright(high * (high + 1), 1) + low, n_tasks
    ).cast("int")
    tiles = replicated.withColumn("tile", F.xxhash64("group", low, high))
    return tiles.repartitionById(n_tasks, task).sortWithinPartitions("tile", "block")


def _verify_tiles(
    tiles: pa.RecordBatch, threshold: float, shingle_words: int
) -> pa.RecordBatch:
    """Check exact Jaccard similarity per tile, counting each pair only in its first common group."""
    sets = shingles.shingle_sets(tiles["text"], shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    earlier_groups = tiles["earlier_groups"].to_numpy(zero_copy_only=False)
    block = tiles["block"].to_numpy()
    partner = tiles["partner"].to_numpy()
    links = []
    for tile in batches.run_slices(tiles["tile"].to_numpy()):
        rows = slice(0, np.count_nonzero(block[tile] <= partner[tile]))
        columns = slice(np.count_nonzero(block[tile] < partner[tile]), None)
        intersection_sizes = shingles.intersection_sizes(sets[tile], rows, columns)
        union_sizes = (
            sizes[tile][rows, None] + sizes[tile][columns] - intersection_sizes
        )
        is_link = intersection_sizes / union_sizes >= threshold
        if any(map(len, earlier_groups[tile])):
            is_link &= (
                shingles.intersection_sizes(earlier_groups[tile], rows, columns) == 0
            )
        pairs = np.argwhere(is_link) + (tile.start, tile.start + columns.start)
        links.append(pairs[pairs[:, 0] < pairs[:, 1]].astype(np.int32))
    accumulator = components.LinkAccumulator(
        tiles["id"].to_numpy(), tiles["copies"].to_numpy()
    )
    accumulator.add(*np.vstack(links).T)
    return accumulator.findings()


class TileComparer:
    """Finds similarity links in a materialized table of ``id``, ``copies`` and ``text``."""

    def __init__(
        self, texts: DataFrame, shingle_words: int, scratch: storage.ScratchSpace
    ) -> None:
        self._texts = texts
        self._shingle_words = shingle_words
        self._scratch = scratch

    def findings(
        self, memberships: DataFrame, is_passive: Column, threshold: float
    ) -> DataFrame:
        """Return materialized link statistics for within-group pairs that are not both passive.

        ``memberships`` is scanned twice and must have ``id``, ``n_shingles``, ``group`` and the
        group's ``size``. A pair that shares several groups is counted only in the largest.
        """
        shingle_words = self._shingle_words

        def verify_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches.rebatch_by_key(
                batches.chunk_batches(record_batches), "tile"
            ):
                yield _verify_tiles(batch, threshold, shingle_words)

        assignments = self._scratch.materialize(_assign_blocks(memberships, is_passive))
        tiles = _in_tiles(
            self._texts.join(frames.broadcast_if_small(assignments), "id")
        )
        return self._scratch.materialize(
            tiles.mapInArrow(verify_partition, components.LINK_STATS_SCHEMA)
        )
