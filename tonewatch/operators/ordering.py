"""Row numbers and running totals within groups that are too large for a single task.

A plain window processes a whole group, such as one of two classes, in a single task. Here the sort
order is range-partitioned into *blocks*: a window runs within each block, and the sums of preceding
blocks are joined from an offsets table with one row per block. A block ID is any expression that is
non-decreasing in the sort order. It depends only on the row, so task retries are deterministic.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"

# Keeps the quantile sketch and per-group offsets small; 10^12 rows give 60 million rows per block.
MAX_BLOCKS = 1 << 14
_BLOCKS_PER_PARTITION = 8


def _block_count(df: DataFrame) -> int:
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(n_partitions * _BLOCKS_PER_PARTITION, MAX_BLOCKS)


def with_uniform_blocks(df: DataFrame, fraction: Column) -> DataFrame:
    """Assign block IDs from a value uniformly distributed over [0, 1), such as a hash."""
    return df.withColumn(BLOCK, F.floor(fraction * _block_count(df)))


def with_quantile_blocks(df: DataFrame, key: Column) -> DataFrame:
    """Assign rows to roughly equal-sized blocks by a non-null numeric key, even if it is skewed.

    Triggers one Spark job, which reads only the key.
    """
    n_blocks = _block_count(df)
    keyed = df.withColumn("_key", key.cast("double"))
    edges = keyed.approxQuantile(
        "_key", [n / n_blocks for n in range(n_blocks)], 0.5 / n_blocks
    )
    # The extra edge at zero guarantees the two buckets Bucketizer requires, even for empty input.
    splits = sorted({-math.inf, 0.0, *edges, math.inf})
    return (
        Bucketizer(splits=splits, inputCol="_key", outputCol=BLOCK)
        .transform(keyed)
        .drop("_key")
    )


def with_running_totals(
    blocked_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and a group ``<name>_total`` per measure.

    ``order_by`` must be unique within a group. The input is read twice and should be cheap to scan.
    """
    block_keys = [*by, BLOCK]
    group_window = Window.partitionBy(*by).orderBy(BLOCK)
    prior_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_window = (
        Window.partitionBy(block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    sums = blocked_df.groupBy(block_keys).agg(
        *(F.sum(measures[name]).alias(name) for name in measures)
    )
    offsets = sums.select(
        *block_keys,
        *(
            F.zeroifnull(F.sum(name).over(prior_window)).alias(f"{name}_so_far")
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in measures),
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(measure).over(block_window)
        for name, measure in measures.items()
    }
    return blocked_df.join(offsets, block_keys).withColumns(running_totals).drop(BLOCK)


def with_position(
    blocked_df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, a contiguous zero-based row number per group, and ``group_size``."""
    counts = with_running_totals(blocked_df, by, order_by, {"rows": F.lit(1)})
    numbered = counts.withColumn("position", F.col("rows_so_far") - 1).drop(
        "rows_so_far"
    )
    return numbered.withColumnRenamed("rows_total", "group_size")


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes the limit down to each task before the shuffle, so large groups are safe.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= top_n)
