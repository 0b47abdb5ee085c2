"""Maintains the training table: the labelled dataset plus upserts from moderator verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators import labels
from tonewatch.sources import requests as bodies
from tonewatch.sources import storage, tables
from tonewatch.sources.batch_tables import UpsertTable

# Moderated examples are compacted in partitions of 2**_PART_BITS consecutive ids.
_PART_BITS = 32

_NUM_SALTS = 32

_EXAMPLE_SCHEMA = "example_id bigint, content string, label int"


def _build_examples(latest_verdicts: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each valid request's text with its latest ``verdict``.

    The scan is pruned to id ranges that have verdicts. Requests are deduplicated before the join,
    so the join key is unique on both sides.
    """
    request_ids = latest_verdicts.select("request_id")
    candidates = storage.prune_by_id_ranges(
        requests.select("request_id", "body"), request_ids
    )
    joined_df = candidates.dropDuplicates(["request_id"]).join(
        latest_verdicts, "request_id"
    )
    return bodies.valid_requests(joined_df).selectExpr(
        "request_id example_id", "content", "verdict.*"
    )


def _get_rejected_verdicts(verdicts: DataFrame, unmatched_ids: DataFrame) -> DataFrame:
    """Return rejected verdicts with a ``reason``, given the ids that have no valid request.

    Only valid verdicts are joined. The join is salted to avoid skew from heavily appealed requests.
    """
    reason = F.when(
        F.col("label").isNull() | ~labels.has_valid_label(), "bad_label"
    ).when(F.col("request_id").isNull(), "missing_request")
    invalid_df = verdicts.withColumn("reason", reason).dropna(subset="reason")
    valid_df = labels.filter_valid_verdicts(verdicts).withColumn(
        "salt", F.pmod(F.hash("verdict_id"), _NUM_SALTS)
    )
    salted_ids = unmatched_ids.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    orphans = valid_df.join(salted_ids, ["request_id", "salt"], "semi").drop("salt")
    unmatched_df = orphans.withColumn("reason", F.lit("unknown_or_invalid_request"))
    return invalid_df.unionByName(unmatched_df).distinct()


class TrainingTable:
    """Training examples keyed by ``source`` (``dataset`` or ``verdict``) and ``example_id``.

    The verdict timestamp determines the current row for a moderated example. Batches can therefore
    be replayed or arrive out of order, and applying one never reads or rewrites the table.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._dataset_path = storage.join_path(path, "dataset")
        self._judged = UpsertTable(
            spark,
            storage.join_path(path, "judged"),
            f"{_EXAMPLE_SCHEMA}, decided_at timestamp, verdict_id bigint",
            key=["example_id"],
            precedence=labels.VERDICT_ORDER,
            part=F.shiftright("example_id", _PART_BITS),
        )
        self._ignored = UpsertTable(
            spark,
            storage.join_path(path, "ignored_verdicts"),
            f"{tables.SCHEMAS['moderator_verdicts']}, reason string",
            key=["verdict_id"],
            part=F.shiftright("verdict_id", _PART_BITS),
        )

    def set_dataset(self, comments: DataFrame) -> None:
        """Create or overwrite the base dataset with the usable comments, preserving verdicts."""
        examples = labels.filter_usable(comments).select(
            F.col("comment_id").alias("example_id"), "content", "label"
        )
        storage.write_table(examples, self._dataset_path)

    def apply(
        self, verdicts: DataFrame, requests: DataFrame, batch_id: int | None = None
    ) -> None:
        """Upsert a batch of verdicts, quarantining those without a valid label or request.

        Verdicts are first deduplicated to the latest per request; only those requests are parsed.
        """
        with storage.cached(labels.get_latest_verdicts(verdicts)) as latest_verdicts:
            committed_df = self._judged.commit(
                _build_examples(latest_verdicts, requests), batch_id
            )
            matched_ids = committed_df.select(F.col("example_id").alias("request_id"))
            unmatched_ids = latest_verdicts.select("request_id").join(
                matched_ids, "request_id", "anti"
            )
            self._ignored.commit(
                _get_rejected_verdicts(verdicts, unmatched_ids), batch_id
            )

    def read(self) -> DataFrame:
        """Return ``source``, ``example_id``, ``content`` and ``label`` for each current example."""
        dataset = storage.read_or_empty(self.spark, self._dataset_path, _EXAMPLE_SCHEMA)
        moderated_df = self._judged.read().select(
            F.lit("verdict").alias("source"), *dataset.columns
        )
        return dataset.select(F.lit("dataset").alias("source"), "*").unionByName(
            moderated_df
        )

    def as_comments(self) -> DataFrame:
        """Return the examples in the schema that the training jobs expect."""
        comment_id = F.xxhash64("source", "example_id").alias("comment_id")
        return self.read().select(comment_id, "content", "label")

    def ignored_verdicts(self) -> DataFrame:
        """Return the quarantined verdicts, each with its ``reason``."""
        return self._ignored.read()
