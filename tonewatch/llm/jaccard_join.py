"""Joins documents on the Jaccard similarity of their word shingles and clusters near duplicates.

The corpus is sketched once and exact duplicates are collapsed. ``chosen_path`` then generates
candidate groups, and only their texts are compared, exactly and in ``tiles`` of a bounded size.

Large groups of near duplicates avoid an all-pairs comparison. Members are first compared with one
central text, the *pivot*. Jaccard distance obeys the triangle inequality, so those within half the
allowed distance of it, the *core*, are all linked to each other. Only the remaining members are
compared with the whole group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.llm import batches, components, frames, shingles, tiles
from tonewatch.llm.chosen_path import JoinSettings, find_candidate_groups
from tonewatch.sources import storage

_SKETCH_SCHEMA = (
    "id bigint, version bigint, fingerprint binary, n_shingles bigint, sketch binary"
)


def _sketch_batch(batch: pa.RecordBatch, settings: JoinSettings) -> pa.RecordBatch:
    shingle_sets = shingles.compute_shingles(batch["text"], settings.shingle_words)
    fingerprints = [
        xxhash.xxh3_128_digest(hashes) if len(hashes) else doc_id.tobytes()
        for doc_id, hashes in zip(
            batch["id"].to_numpy(), shingle_sets.by_text(), strict=True
        )
    ]
    columns = {
        "id": batch["id"],
        "version": batch["version"],
        "fingerprint": fingerprints,
        "n_shingles": np.diff(shingle_sets.bounds),
        "sketch": [
            sketch.tobytes()
            for sketch in shingles.minhash_sketches(shingle_sets, settings.seed)
        ],
    }
    return pa.record_batch(columns)


def _assign_representatives(
    texts: DataFrame, settings: JoinSettings, scratch: storage.ScratchSpace
) -> DataFrame:
    """Assign each id its representative; only non-empty representatives keep their sketch."""

    def sketch_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _sketch_batch(chunk, settings)
            for chunk in batches.chunk_batches(record_batches)
        )

    longest_text = F.max(
        F.struct("n_shingles", "fingerprint", "version", "sketch")
    ).alias("text")
    by_id = (
        texts.mapInArrow(sketch_partition, _SKETCH_SCHEMA)
        .groupBy("id")
        .agg(longest_text)
        .select("id", "text.*")
    )
    needs_sketch = (F.col("id") == F.col("representative")) & (F.col("n_shingles") > 0)
    sketch_col = F.when(needs_sketch, F.col("sketch"))
    return components.with_duplicate_stats(scratch.materialize(by_id)).withColumn(
        "sketch", sketch_col
    )


def _merged_groups(candidates: DataFrame, scratch: storage.ScratchSpace) -> DataFrame:
    """Merge overlapping groups into a materialized table of ``id``, ``group`` and ``n_buckets``.

    ``n_buckets`` counts the id's occurrences in the group. Separate runs find nearly the same group
    under different labels, so each group takes the smallest label held by any of its members. This
    merges them without computing a transitive closure over the corpus.
    """
    bucket_counts = candidates.groupBy("id", F.col("group").alias("name")).count()
    min_label = F.min("name").over(Window.partitionBy("id"))
    labelled = scratch.materialize(bucket_counts.withColumn("least", min_label))
    relabelled = frames.with_group_totals(
        labelled, "name", "id", {"group": F.min("least")}
    )
    merged = relabelled.groupBy("id", "group").agg(F.sum("count").alias("n_buckets"))
    return scratch.materialize(merged)


def _build_memberships(
    groups: DataFrame, members: DataFrame, scratch: storage.ScratchSpace
) -> DataFrame:
    """Add each group's ``size`` and ``pivot``, and the primary groups of the id and the pivot.

    The pivot is the most frequent member, which shares the most tokens with the others.
    An id's primary group (``home``) is the largest group it belongs to.
    """
    group_aggs = {
        "size": F.count("*"),
        "pivot": F.max_by("id", F.struct("n_buckets", "id")),
    }
    with_group_stats = frames.with_group_totals(groups, "group", "id", group_aggs)
    enriched = with_group_stats.join(
        members.select("id", "version", "copies", "n_shingles"), "id"
    )
    primary_group = F.max_by("group", F.struct("size", "group")).over(
        Window.partitionBy("id")
    )
    with_primary = scratch.materialize(enriched.withColumn("home", primary_group))
    pivot_aggs = {
        "pivot_home": F.max(F.when(F.col("id") == F.col("pivot"), F.col("home")))
    }
    return scratch.materialize(
        frames.with_group_totals(with_primary, "group", "id", pivot_aggs)
    )


def _compute_link_stats(
    memberships: DataFrame,
    comparer: tiles.TileComparer,
    threshold: float,
    core_threshold: float,
) -> DataFrame:
    """Compute link stats; texts meeting ``core_threshold`` against their pivot are all linked."""
    is_primary = F.col("home") == F.col("group")
    shares_pivot_primary = F.col("home") == F.col("pivot_home")
    large_groups = memberships.filter(
        is_primary & shares_pivot_primary & (F.col("size") > tiles.MIN_BLOCK_ROWS)
    )
    pivot_matches = comparer.findings(
        large_groups, F.col("id") != F.col("pivot"), core_threshold
    )
    core_ids = pivot_matches.select("id", F.lit(True).alias("in_core")).distinct()
    flagged = memberships.join(core_ids, "id", "left")
    in_core = F.col("in_core").isNotNull()

    cores = flagged.filter(is_primary & in_core)
    core_totals = frames.with_group_totals(
        cores, "group", "id", {"all_copies": F.sum("copies")}
    )
    n_links = (F.col("all_copies") - F.col("copies")).alias("n_links")
    core_links = core_totals.select("id", n_links, F.col("pivot").alias("root"))
    # Members that share another primary group with the pivot are already compared in that group.
    is_passive = shares_pivot_primary & (in_core | ~is_primary)
    return core_links.unionByName(comparer.findings(flagged, is_passive, threshold))


def _cluster_documents(
    documents: DataFrame, settings: JoinSettings, id_column: str, core_threshold: float
) -> DataFrame:
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64("text").alias("version"),
        frames.sanitize_text("text").alias("text"),
    ).dropna(subset="id")
    with storage.ScratchSpace(documents.sparkSession, "jaccard-join") as scratch:
        members = scratch.materialize(_assign_representatives(texts, settings, scratch))
        sketches = members.dropna(subset="sketch").select("id", "sketch")
        groups = _merged_groups(
            find_candidate_groups(sketches, settings, scratch), scratch
        )
        memberships = _build_memberships(groups, members, scratch)

        candidates = memberships.filter("home = group").select(
            "id", "version", "copies"
        )
        candidate_texts = texts.join(
            frames.broadcast_if_small(candidates), ["id", "version"]
        )
        unique_texts = scratch.materialize(
            candidate_texts.dropDuplicates(["id", "version"])
        )
        comparer = tiles.TileComparer(unique_texts, settings.shingle_words, scratch)
        link_stats = _compute_link_stats(
            memberships, comparer, settings.threshold, core_threshold
        )
        clusters = components.assign_clusters(
            members, scratch.materialize(link_stats), scratch
        )
    return clusters.select(F.col("id").alias(id_column), "class_id", "n_links")


def similar_documents(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    *,
    id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per integer id, with its cluster (``class_id``) and ``n_links``.

    Two documents are linked if the Jaccard similarity of the shingles of their full ``text`` meets
    the threshold. Text is split on whitespace and lowercased, and a text shorter than the shingle
    size forms a single shingle. There are no false positives, and each link is found with at least
    the target recall. ``class_id`` is the smallest id in the connected component.

    Null, empty or blank texts have no links. Rows with a null id are dropped. Rows that share an id
    are deduplicated, keeping the longest text. Other columns are ignored.
    """
    return _cluster_documents(
        documents, settings, id_column, core_threshold=(1 + settings.threshold) / 2
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    *,
    id_column: str = "doc_id"
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns.

    The clusters match those of ``similar_documents``. Since links are not counted, a core only has
    to be connected, so it includes every text linked to its pivot.

    Rows that share an id are kept or dropped together, and rows with a null id are kept.
    """
    clusters = _cluster_documents(
        documents, settings, id_column, core_threshold=settings.threshold
    )
    duplicates = clusters.filter(F.col(id_column) != F.col("class_id")).select(
        id_column
    )
    return frames.exclude_ids(documents, duplicates)
