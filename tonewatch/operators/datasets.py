"""Split labelled rows into a balanced test set and two nested training sets, and shuffle them."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.buckets import SEED, random_fraction, seeded_digest
from tonewatch.operators import labels, ordering
from tonewatch.sources import storage

DATASETS = ("test", "train_1", "train_2")

# Unique key and sort order of CSV records.
RECORD_KEY = ("file_id", "record_no")


@dataclass(frozen=True)
class SplitBoundaries:
    """Per-class split boundaries, as row positions in dataset order.

    ``test`` contains the rows before ``test_end``, ``train_1`` those in ``[test_end, train_end)``,
    and ``train_2`` all rows from ``test_end`` onward. A smaller class contributes fewer rows.
    """

    test_end: int = 50_000
    train_end: int = 200_000

    def __post_init__(self) -> None:
        if not 0 <= self.test_end <= self.train_end:
            raise ValueError("the cuts must satisfy 0 <= test_end <= train_end")

    @classmethod
    def for_size(cls, n_rows: int) -> Self:
        """Return the default boundaries, scaled down if the test set would exceed 20% of rows."""
        test_end = min(cls.test_end, n_rows // 10)
        return cls(test_end, test_end * cls.train_end // cls.test_end)


def with_class_position(comments_df: DataFrame) -> DataFrame:
    """Filter to valid labels and add per-class ``position`` (by ``comment_id``) and ``group_size``."""
    bucketed_df = ordering.with_quantile_blocks(
        comments_df.filter(labels.has_valid_label()), F.col("comment_id")
    )
    return ordering.with_position(bucketed_df, ["label"], ["comment_id"])


def _with_dataset(
    df: DataFrame, is_past_test: Column, is_past_train: Column
) -> DataFrame:
    datasets = (
        F.when(is_past_train, F.lit(["train_2"]))
        .when(is_past_test, F.lit(["train_1", "train_2"]))
        .otherwise(F.lit(["test"]))
    )
    return df.withColumn("dataset", F.explode(datasets))


def assign_comments_to_datasets(
    comments_df: DataFrame, boundaries: SplitBoundaries
) -> DataFrame:
    """Number comments within each class and return one row per comment and assigned ``dataset``."""
    position = F.col("position")
    numbered_df = with_class_position(comments_df)
    return _with_dataset(
        numbered_df, position >= boundaries.test_end, position >= boundaries.train_end
    )


def assign_records_to_datasets(
    records_df: DataFrame, boundaries: SplitBoundaries, longest_file: int
) -> DataFrame:
    """Return one row per CSV record of either class and assigned ``dataset``.

    Only the keys are numbered to find the four boundary records (two per class), so the text is
    not shuffled. ``longest_file`` is the maximum record number and lets one file span many blocks.
    """
    sort_key = F.col("file_id") + F.col("record_no") / (longest_file + 1)
    bucketed_df = ordering.with_quantile_blocks(
        records_df.select("label", *RECORD_KEY), sort_key
    )
    numbered_df = ordering.with_position(bucketed_df, ["label"], RECORD_KEY)
    boundary_df = numbered_df.filter(
        F.col("position").isin(boundaries.test_end, boundaries.train_end)
    )
    boundary_records = storage.collect_bounded(
        boundary_df, 4, "records at the cuts"
    ).to_pylist()

    def is_at_or_after(position: int) -> Column:
        condition = F.lit(False)
        for record in (row for row in boundary_records if row["position"] == position):
            key = F.struct(
                *(F.lit(record[name]).cast("long").alias(name) for name in RECORD_KEY)
            )
            condition |= (F.col("label") == record["label"]) & (
                F.struct(*RECORD_KEY) >= key
            )
        return condition

    return _with_dataset(
        records_df,
        is_at_or_after(boundaries.test_end),
        is_at_or_after(boundaries.train_end),
    )


def shuffle_within_groups(
    df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add ``shuffled_position``, a seeded permutation within each group.

    ``key_cols`` must uniquely identify a row.
    """
    randomized_df = df.withColumn(
        "_draw", random_fraction(*group_cols, *key_cols, seed=seed)
    )
    bucketed_df = ordering.with_uniform_blocks(randomized_df, F.col("_draw"))
    shuffled_df = ordering.with_position(bucketed_df, group_cols, ["_draw", *key_cols])
    return shuffled_df.select(*df.columns, F.col("position").alias("shuffled_position"))


def shuffle_by_digest(comments_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``shuffled_position``, ordered by each id's seeded MD5 so other tools can reproduce it."""
    hashed_df = comments_df.withColumn("_digest", seeded_digest("comment_id", seed))
    leading_bits = F.conv(F.substring("_digest", 1, 8), 16, 10).cast("double")
    bucketed_df = ordering.with_uniform_blocks(hashed_df, leading_bits / (1 << 32))
    shuffled_df = ordering.with_position(bucketed_df, [], ["_digest", "comment_id"])
    return shuffled_df.select(
        *comments_df.columns, F.col("position").alias("shuffled_position")
    )
