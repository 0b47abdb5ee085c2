"""Labelled comments as CSV with the header ``Content,Label``.

The dialect is RFC 4180, as pandas and spreadsheets write it: inner quotes are doubled, quoted
fields may hold line breaks, and a backslash is an ordinary character. Spark's defaults differ on
all three and would turn the tail of a quoted comment into its label.

CSV arrives as files or as uploads stored whole in a table. Both are cut into fields by the same
code and give the same *records*: ``file_id``, ``record_no`` (from 1, without the header and empty
lines), ``content``, ``label``, ``status`` and ``added_at``, the time at which the file arrived.
"""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.sources import csv_lines, storage

RECORD_SCHEMA = "file_id bigint, record_no bigint, content string, label int, status string, added_at timestamp"

# Limit the files per read, because file IDs are assigned in driver memory.
MAX_FILES = 5_000_000

# A fixed line separator keeps Spark from rewriting CR and CRLF inside quoted fields.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


class Uploads(NamedTuple):
    """The file count (including empty files) and parsed records of a set of CSV files."""

    n_files: int
    records: DataFrame


def _typed_columns(
    has_two_fields: Column, content: Column, label: Column
) -> list[Column]:
    """Validate a record's raw fields and return ``content``, ``label`` and ``status`` columns."""
    content = F.nullif(content, F.lit(""))
    label = F.nullif(label, F.lit(""))
    is_valid_label = label.isin("0", "1")
    status = (
        F.when(~has_two_fields, "bad_shape")
        .when(content.isNull(), "missing_content")
        .when(label.isNull(), "missing_label")
        .when(~is_valid_label, "bad_label")
        .otherwise("ok")
    )
    return [
        F.when(has_two_fields, content).alias("content"),
        F.when(has_two_fields & is_valid_label, label.try_cast("int")).alias("label"),
        status.alias("status"),
    ]


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse records from rows of ``file_id``, ``added_at``, ``record_no`` and the full ``line``."""
    fields = (
        lines.where(F.col("record_no") > 0)
        .withColumn("first", F.regexp_extract("line", rf"\A{_FIELD_PATTERN}", 0))
        .withColumn("rest", F.substr("line", F.length("first") + 1))
        .withColumns(
            {
                "two_fields": F.col("rest").rlike(rf"\A,{_FIELD_PATTERN}\z"),
                "first": _unquote(F.col("first")),
                "second": _unquote(F.substr("rest", F.lit(2))),
            }
        )
    )
    typed_columns = _typed_columns(F.col("two_fields"), F.col("first"), F.col("second"))
    return fields.select(
        "file_id", F.col("record_no").cast("bigint"), *typed_columns, "added_at"
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse ``comment_files`` rows into records without a shuffle; supports streaming input.

    Each upload is parsed independently, so malformed quoting in one cannot affect another.
    """
    lines = F.array_remove(
        F.regexp_extract_all("csv_text", F.lit(_LINE_PATTERN), 1), ""
    )
    numbered_lines = F.posexplode(lines).alias("record_no", "line")
    added_at = F.col("uploaded_at").alias("added_at")
    return parse_records(uploads.select("file_id", added_at, numbered_lines))


def stored_before(uploads: DataFrame, moment: datetime) -> Uploads:
    """Count and parse the ``comment_files`` rows uploaded before ``moment``."""
    earlier_uploads = uploads.where(F.col("uploaded_at") < moment)
    return Uploads(earlier_uploads.count(), parse_uploads(earlier_uploads))


def read_files(
    spark: SparkSession, path: str, before: datetime | None = None
) -> Uploads:
    """Read a CSV file or directory, optionally limited to files modified ``before`` a cutoff.

    The cutoff is truncated to whole seconds. ``file_id`` is assigned from 1 in file name order.
    Each file is parsed independently.
    """
    reader = spark.read.options(**csv_lines.LINE_OPTIONS)
    if before:
        reader.options(
            timeZone="UTC", modifiedBefore=f"{before.astimezone(UTC):%Y-%m-%dT%H:%M:%S}"
        )
    lines = reader.text(path)
    file_names = lines.inputFiles()
    if len(file_names) > MAX_FILES:
        raise storage.SizeLimitError(f"more than {MAX_FILES:,} CSV files")
    file_rows = (
        {"file_id": n, "file": name}
        for n, name in enumerate(sorted(file_names), start=1)
    )
    file_ids = storage.create_local_dataframe(
        spark, file_rows, "file_id bigint, file string"
    )
    with storage.ScratchSpace(spark, "csv-lines") as scratch:
        records = csv_lines.assemble_records(
            csv_lines.with_file_metadata(lines), file_ids, scratch
        )
        return Uploads(
            len(file_names), storage.materialize(parse_records(records), "csv-records")
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from a CSV file or directory; see ``read_files``."""
    return read_files(spark, path).records


def as_comments(records: DataFrame) -> DataFrame:
    """Convert records to labelled comments, hashing file ID and record number to ``comment_id``."""
    return records.withColumn("comment_id", F.xxhash64("file_id", "record_no"))


def write_comments(comments: DataFrame, path: str) -> None:
    """Overwrite the directory ``path`` with CSV files of ``content`` and ``label``, in row order."""
    output_df = comments.select(
        F.col("content").alias("Content"), F.col("label").alias("Label")
    )
    output_df.write.mode("overwrite").options(**_DIALECT).csv(path)
