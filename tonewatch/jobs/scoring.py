"""Batch jobs that score a table of requests with a published model.

The model is loaded before any write, so a missing or corrupt model produces no output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.decisions import response_columns
from tonewatch.operators import responses, traffic
from tonewatch.sources import requests as bodies
from tonewatch.sources import storage
from tonewatch.sources.batch_tables import UpsertTable
from tonewatch.sources.model_store import ModelStore


def validate_requests(requests: DataFrame, output_dir: str) -> DataFrame:
    """Parse, deduplicate and write ``requests``, quarantining invalid bodies with a reason."""
    parsed_df = bodies.parse_bodies(requests).distinct()
    path = storage.join_path(output_dir, "requests")
    return storage.write_with_quarantine(parsed_df, F.col("status") == bodies.OK, path)


def score_requests(
    requests: DataFrame, model_store: ModelStore, output_dir: str
) -> DataFrame:
    """Write one response per request to ``responses``, quarantining invalid requests."""
    responses_df = responses.build_responses(requests, model_store.load()).distinct()
    path = storage.join_path(output_dir, "responses")
    return storage.write_with_quarantine(responses_df, responses.is_scored(), path)


def current_responses(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table holding the latest response and previous label for each valid request."""
    schema = (
        "request_id bigint, model_id bigint, hate_probability double, label string, "
        "previous_label string"
    )
    path = storage.join_path(output_dir, "current_responses")
    return UpsertTable(spark, path, schema, ["request_id"])


def rescore(
    requests: DataFrame,
    model_store: ModelStore,
    output_dir: str,
    model_id: int | None = None,
) -> DataFrame:
    """Incrementally update ``current_responses`` with the given model (default: the latest).

    Requests not yet scored by this model are identified by id alone, and the scan is pruned to
    those ids. Responses are committed atomically, so an interrupted run leaves the table
    unchanged, and reruns are idempotent.

    A sort-merge join is forced because stored responses compress so well that millions of rows
    could fall under the broadcast threshold.
    """
    classifier = model_store.load(model_id)
    table = current_responses(requests.sparkSession, output_dir)
    existing_df = table.read().select(
        "request_id", "model_id", F.col("label").alias("previous_label")
    )
    request_ids = requests.select("request_id").distinct()
    joined_df = request_ids.join(existing_df.hint("merge"), "request_id", "left")
    with storage.ScratchSpace(requests.sparkSession, "rescoring") as scratch:
        pending_df = scratch.materialize(
            joined_df.filter(~F.col("model_id").eqNullSafe(classifier.model_id))
        )
        pruned_requests = storage.prune_by_id_ranges(
            requests, pending_df.select("request_id")
        )
        rescored_df = (
            responses.score_valid_requests(pruned_requests, classifier)
            .select("request_id", "score")
            .dropDuplicates(["request_id"])
            .join(pending_df.hint("merge"), "request_id")
            .withColumn("model_id", F.lit(classifier.model_id).cast("bigint"))
        )
        table.commit(rescored_df.select("*", *response_columns(F.col("score"))))
    return table.read()


def write_block_list(
    requests: DataFrame,
    model_store: ModelStore,
    output_dir: str,
    min_toxic: int = traffic.MIN_TOXIC_REQUESTS,
    min_share: float = traffic.MIN_TOXIC_SHARE,
) -> DataFrame:
    """Overwrite ``block_list`` with the users who repeatedly post toxic comments."""
    offenders = traffic.find_repeat_offenders(
        requests, model_store.load(), min_toxic, min_share
    )
    return storage.write_table(offenders, storage.join_path(output_dir, "block_list"))
