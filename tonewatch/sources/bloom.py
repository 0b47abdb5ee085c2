"""A DataFrame-backed Bloom filter that prefilters a scan without shuffling it."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is a 32 MB bit array of 64-bit cells. A hash's low bits select a cell, and the six
# hash bits at each of these offsets select a bit within that cell.
_CELLS = 1 << 22
_BIT_OFFSETS = (40, 46, 52, 58)

# Each broadcast row has about 64 bytes of overhead, so cells are packed into blocks.
_CELLS_PER_BLOCK = 128


def _bit_mask(draw: Column, place: int) -> Column:
    bit_index = F.shiftright(draw, place).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def _pack_into_blocks(cells: DataFrame) -> DataFrame:
    """Return one row per non-empty ``_block``, with its cells' ``_bits`` as a dense array."""
    bits_by_cell = F.map_from_entries(F.collect_list(F.struct("_cell", "_bits"))).alias(
        "_used"
    )
    cell_indices = F.sequence(F.lit(0), F.lit(_CELLS_PER_BLOCK - 1))
    bits = F.transform(
        cell_indices, lambda cell: F.zeroifnull(F.try_element_at("_used", cell))
    )
    return (
        cells.groupBy("_block").agg(bits_by_cell).select("_block", bits.alias("_bits"))
    )


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows whose key may be in ``keys``, a DataFrame of any size with only the key column.

    There are no false negatives. The false positive rate is about 2% at 30 million keys and about
    one in three at 100 million. Only the filter is broadcast: at most 2^15 rows of 1 KB each.
    """
    [key_column] = keys.columns
    key_hash = F.xxhash64(F.col(key_column).try_cast(rows.schema[key_column].dataType))
    block = F.floor(F.pmod(key_hash, _CELLS) / _CELLS_PER_BLOCK).alias("_block")
    cell = F.pmod(key_hash, _CELLS_PER_BLOCK).cast("int")
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (_bit_mask(key_hash, offset) for offset in _BIT_OFFSETS),
    )
    cells = keys.groupBy(block, cell.alias("_cell")).agg(F.bit_or(mask).alias("_bits"))
    probed = rows.select("*", block).join(
        F.broadcast(_pack_into_blocks(cells)), "_block"
    )
    return probed.filter(F.get("_bits", cell).bitwiseAND(mask) == mask).drop(
        "_block", "_bits"
    )
