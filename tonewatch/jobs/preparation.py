"""Jobs that turn raw labelled data into validated tables and CSV datasets.

Each job writes its own subdirectories of ``output_dir`` and overwrites only those on a rerun.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.operators import datasets, labels
from tonewatch.operators.datasets import RECORD_KEY, SplitBoundaries
from tonewatch.session import run_concurrently
from tonewatch.sources import comment_csv, storage

log = logging.getLogger(__name__)


class BuiltDatasets(NamedTuple):
    """Accepted record counts per label, the split boundaries used, and a ``members`` table scan."""

    label_counts: dict[int, int]
    cuts: SplitBoundaries
    members: DataFrame


def _write_validated(df: DataFrame, path: str) -> DataFrame:
    return storage.write_with_quarantine(df, F.col("status") == "ok", path).select(
        df.columns
    )


def ingest_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Write CSV records to the typed ``records`` table, quarantining invalid ones with a reason."""
    return _write_validated(records, storage.join_path(output_dir, "records"))


def validate_comments(comments: DataFrame, output_dir: str) -> DataFrame:
    """Write usable comments to the ``comments`` table, quarantining the rest with a reason."""
    return _write_validated(
        labels.with_status(comments), storage.join_path(output_dir, "comments")
    )


def quarantine_invalid_comments(comments: DataFrame, output_dir: str) -> DataFrame:
    """Write comments excluded from training to ``rejected_comments``, with the rejection reason.

    Comments read from CSV keep the ``status`` of their source record.
    """
    validated_df = (
        comments if "status" in comments.columns else labels.with_status(comments)
    )
    rejected_df = validated_df.filter(F.col("status") != "ok")
    return storage.write_table(
        rejected_df, storage.join_path(output_dir, "rejected_comments")
    )


def export_csv(comments: DataFrame, output_dir: str) -> DataFrame:
    """Write rows with a valid label as CSV under ``export`` and return the data read back."""
    path = storage.join_path(output_dir, "export")
    comment_csv.write_comments(comments.filter(labels.has_valid_label()), path)
    return comment_csv.read_records(comments.sparkSession, path).select(
        "content", "label"
    )


def assign_datasets(
    records: DataFrame, output_dir: str, boundaries: SplitBoundaries | None = None
) -> BuiltDatasets:
    """Assign CSV records to datasets and shuffled positions, and write them to ``members``.

    Malformed records and those with invalid labels are quarantined under ``records``; empty text
    is allowed. If ``boundaries`` is omitted, the defaults are scaled to the input size.
    """
    validated_df = storage.write_with_quarantine(
        records, labels.has_valid_label(), storage.join_path(output_dir, "records")
    )
    accepted_df = validated_df.filter(F.col(storage.OUTCOME) == storage.ACCEPTED)
    stats_df = accepted_df.groupBy("label").agg(
        F.count("*").alias("n"), F.max("record_no").alias("last")
    )
    label_stats = (
        storage.collect_bounded(stats_df, 2, "classes").sort_by("label").to_pydict()
    )
    label_counts = dict(zip(label_stats["label"], label_stats["n"], strict=True))
    log.info("records of each label: %s", label_counts)

    boundaries = boundaries or SplitBoundaries.for_size(sum(label_stats["n"]))
    assigned_df = datasets.assign_records_to_datasets(
        accepted_df, boundaries, longest_file=max(label_stats["last"], default=0)
    )
    shuffled_df = datasets.shuffle_within_groups(
        assigned_df.select("dataset", *RECORD_KEY, "content", "label"),
        ["dataset"],
        RECORD_KEY,
    )
    members = storage.write_table(
        shuffled_df, storage.join_path(output_dir, "members"), "dataset"
    )
    return BuiltDatasets(label_counts, boundaries, members.select(shuffled_df.columns))


def build_datasets(
    records: DataFrame,
    output_dir: str,
    boundaries: SplitBoundaries | None = None,
    dataset_names: Sequence[str] = datasets.DATASETS,
) -> BuiltDatasets:
    """Run ``assign_datasets`` and write each named dataset (default: all three) to a CSV directory.

    Reading a directory's files in name order yields its rows in shuffled order. The ``members``
    table maps each row back to its source file and record.
    """
    result = assign_datasets(records, output_dir, boundaries)

    def write_dataset(name: str) -> None:
        sorted_df = result.members.filter(F.col("dataset") == name).orderBy(
            "shuffled_position"
        )
        comment_csv.write_comments(sorted_df, storage.join_path(output_dir, name))

    run_concurrently(records.sparkSession, write_dataset, dataset_names)
    return result
