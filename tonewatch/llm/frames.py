"""Skew-safe DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.sources import storage

MAX_BROADCAST_BYTES = 32 << 20

# The salts used by a group are tracked as a bitmask in a single long.
_NUM_SALTS = 64
_SAMPLE_SCALE = 1 << 53


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 with U+FFFD and null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), _NUM_SALTS).cast("int"))


def with_group_totals(
    rows: DataFrame,
    key: str,
    salt_by: str,
    aggregates: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to one partition.

    Groups are partially aggregated in each task, and the results are joined back on the key and a
    salt derived from ``salt_by``. Rows with a null key are dropped, as are groups whose aggregates
    fail ``having``. The input is read twice.
    """
    salted = _with_salt(rows, salt_by)
    groups = salted.groupBy(key).agg(
        F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    if having is not None:
        groups = groups.filter(having)
    salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
    used_salts = F.filter(salts, lambda salt: F.bit_get("_salts", salt) == 1)
    by_salt = groups.select(key, *aggregates, F.explode(used_salts).alias("_salt"))
    return salted.join(by_salt, [key, "_salt"]).drop("_salt")


def _estimate_column_bytes(name: str, data_type: str) -> Column:
    if data_type in ("string", "binary"):
        return 16 + F.zeroifnull(F.octet_length(name))
    if data_type.startswith("array"):
        return 32 + 8 * F.zeroifnull(F.array_size(name))
    return F.lit(8)


def _can_broadcast(df: DataFrame) -> bool:
    row_bytes = sum((_estimate_column_bytes(*column) for column in df.dtypes), F.lit(8))
    [n_bytes] = df.agg(F.zeroifnull(F.sum(row_bytes))).first()
    return n_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated in-memory size is at most ``MAX_BROADCAST_BYTES``.

    Larger inputs fall back to a shuffle join. ``df`` must be materialized, and its columns must be
    scalars or numeric arrays.
    """
    return F.broadcast(df) if _can_broadcast(df) else df


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    salt_by: str,
    *,
    reread: bool = False
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a materialized lookup table of any size.

    A small lookup table is broadcast. Otherwise ``rows`` is salted on ``salt_by``, and each lookup
    row is replicated only to the salts that occur with its key. This reads ``rows`` twice, so it is
    materialized first. Set ``reread`` to skip that when it is cheap to rescan.
    """
    join_keys = [on] if isinstance(on, str) else on
    if _can_broadcast(lookup):
        return rows.join(F.broadcast(lookup), join_keys)
    salted = _with_salt(rows, salt_by)
    if not reread:
        salted = storage.materialize(salted, "look-up")
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, join_keys)
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"]).drop("_salt")


def exclude_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against the single-column DataFrame ``ids``, preserving all columns."""
    [id_column] = ids.columns
    excluded = broadcast_if_small(storage.materialize(ids, "unwanted-ids"))
    return rows.join(excluded, rows[id_column] == excluded[id_column], "left_anti")


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key``, independent of partitioning.

    A pre-filter keeps about twice that many rows, so the sort stays small regardless of task count.
    """
    sample_hash = F.pmod(F.xxhash64(F.lit("sample"), key), _SAMPLE_SCALE)
    fraction = min(1.0, (2 * max_rows + 100) / max(rows.count(), 1))
    return (
        rows.filter(sample_hash < int(fraction * _SAMPLE_SCALE))
        .orderBy(sample_hash)
        .limit(max_rows)
    )
