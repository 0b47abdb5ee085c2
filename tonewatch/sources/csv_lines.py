"""Assemble CSV lines into records, so that multiple tasks can read one large file in parallel.

A quoted field may contain line breaks, so a task that starts mid-file cannot know whether it
starts inside one. Each task therefore tracks the parse state for both cases. The end states of a
file's splits are then chained to resolve each split's actual start state. Only lines that belong
to multiline records are shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.sources import storage

# Split lines on LF only, so a CR inside a quoted field is preserved.
LINE_OPTIONS = {"lineSep": "\n"}

# Matches a line that ends inside a quoted field when parsed from the start of a record.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)

_SPLIT_KEY = ["file", "split"]


def with_file_metadata(lines: DataFrame) -> DataFrame:
    """Return each ``line`` of a text scan with its ``file``, ``split`` and modification time."""
    return lines.select(
        F.input_file_name().alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("added_at"),
        F.make_valid_utf8("value").alias("line"),
    )


def _with_parse_state(lines: DataFrame) -> DataFrame:
    """Add each line's ``row`` index in its split and the parse states before and after the line.

    A *parse state* is twice the number of records started, plus 1 while a quoted field is open.
    The ``_0`` columns assume the split starts outside a quoted field, and ``_1`` inside one.
    """
    line = F.col("line")
    flagged_lines = lines.withColumns(
        {
            "is_blank": line.isin("", "\r"),
            "opens": line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN),
            "closes": line.contains('"')
            & ~F.concat(F.lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN),
        }
    )
    input_columns = lines.columns
    state_columns = ["row", "before_0", "before_1", "after_0", "after_1"]

    def advance_state(
        state: int, is_blank: bool, opens_quote: bool, closes_quote: bool
    ) -> int:
        if state % 2:
            return state - closes_quote
        return state if is_blank else state + 2 + opens_quote

    def track_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split, row_index, after = None, 0, (0, 1)
        for batch in filter(len, batches):
            flags_pdf = batch.select(
                [*_SPLIT_KEY, "is_blank", "opens", "closes"]
            ).to_pandas()
            state_rows = []
            for file, split, *flags in flags_pdf.itertuples(index=False, name=None):
                row_index, before = (
                    (row_index + 1, after)
                    if (file, split) == current_split
                    else (0, (0, 1))
                )
                current_split = (file, split)
                after = [advance_state(state, *flags) for state in before]
                state_rows.append((row_index, *before, *after))
            columns = [
                *batch.select(input_columns).columns,
                *map(pa.array, zip(*state_rows, strict=True)),
            ]
            yield pa.record_batch(columns, names=input_columns + state_columns)

    schema = ", ".join(
        [
            lines.schema.toNullable().toDDL(),
            *(f"{name} bigint" for name in state_columns),
        ]
    )
    return flagged_lines.mapInArrow(track_states, schema)


def _combine_parse_states(
    start: Column, if_outside: Column, if_inside: Column
) -> Column:
    """Compute the file-level parse state from a split's start state and its split-local states."""
    return F.when(start % 2 == 0, start + if_outside).otherwise(start - 1 + if_inside)


def _compute_split_start_states(line_states: DataFrame) -> DataFrame:
    """Compute the parse state at the ``start`` of each split and at the ``end`` of its file."""
    end_states = line_states.groupBy(_SPLIT_KEY).agg(
        F.max(F.struct("row", "after_0", "after_1")).alias("last")
    )
    splits = F.sort_array(F.collect_list(F.struct("split", "last.*"))).alias("splits")

    def append_next_start(starts: Column, split: Column) -> Column:
        next_start = _combine_parse_states(
            F.element_at(starts, -1), split["after_0"], split["after_1"]
        )
        return F.array_append(starts, next_start)

    files = end_states.groupBy("file").agg(splits)
    file_states = files.withColumn(
        "starts", F.aggregate("splits", F.expr("array(0L)"), append_next_start)
    )
    exploded_splits = file_states.select(
        "*", F.posexplode("splits.split").alias("place", "split")
    )
    start = F.get("starts", "place")
    end = F.element_at("starts", -1)
    return exploded_splits.select(*_SPLIT_KEY, start.alias("start"), end.alias("end"))


def assemble_records(
    lines: DataFrame, file_ids: DataFrame, scratch: storage.ScratchSpace
) -> DataFrame:
    """Return each record's ``file_id``, ``added_at``, ``record_no`` and full ``line``.

    ``lines`` must come from ``with_file_metadata`` and must not have been shuffled. ``file_ids``
    maps each ``file`` to its ID. Record 0 is the header. A record with an unclosed quote extends to
    the end of its file. Instead of being assembled, it is emitted as an empty line, which the field
    parser marks as ``bad_shape``.
    """
    line_states = scratch.materialize(_with_parse_state(lines))
    split_states = scratch.materialize(
        _compute_split_start_states(line_states).join(file_ids, "file")
    )
    joined_df = line_states.join(split_states, _SPLIT_KEY)
    before, after = (
        _combine_parse_states(
            F.col("start"), F.col(f"{prefix}_0"), F.col(f"{prefix}_1")
        )
        for prefix in ("before", "after")
    )
    numbered_lines = joined_df.withColumn("record_no", F.shiftright(after, 1) - 1)
    record_key = ["file_id", "added_at", "record_no"]
    is_unclosed = (after % 2 == 1) & (after == F.col("end"))
    is_multiline = ((before % 2 == 1) | (after % 2 == 1)) & ~is_unclosed
    line = F.when(is_unclosed, "").otherwise(F.col("line")).alias("line")
    single_line_df = numbered_lines.where(~is_multiline & (after > before)).select(
        *record_key, line
    )
    parts = F.sort_array(F.collect_list(F.struct("split", "row", "line")))["line"]
    multiline_df = (
        numbered_lines.where(is_multiline)
        .groupBy(record_key)
        .agg(F.array_join(parts, "\n").alias("line"))
    )
    return single_line_df.unionByName(multiline_df).withColumn(
        "line", F.regexp_replace("line", r"\r\z", "")
    )
