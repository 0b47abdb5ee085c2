"""Tests for scratch space, the model store, the run log and streaming output tables."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tonewatch.sources import storage
from tonewatch.sources.model_store import ModelError

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cleanup_removes_only_directories_created_by_job(spark, tmp_path):
    with storage.ScratchSpace(spark, "numbers") as scratch:
        path = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert path.exists()
    assert not path.exists()
    owned_folders = storage.OwnedFolders(spark)
    owned_folders.claim(str(tmp_path))
    owned_folders.remove()
    assert tmp_path.exists()


def test_outlier_id_does_not_widen_scan_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "MAX_BROADCAST_IDS", 0)
    df = storage.write_table(spark.range(10_000), str(tmp_path))
    pruned_df = storage.prune_by_id_ranges(df, df.filter("id = 5 OR id >= 9900"))
    assert pruned_df.count() == 101
    assert (
        "PushedFilters: [Or(And("
        in pruned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert storage.collect_bounded(spark.range(3), 3, "numbers").num_rows == 3
    with pytest.raises(storage.SizeLimitError):
        storage.collect_bounded(spark.range(4), 3, "numbers")


def test_save_requires_explicit_overwrite(empty_store):
    first = made_up.make_keyword_model("grr")
    second = made_up.make_keyword_model("boo", 77)
    empty_store.save(first)
    with pytest.raises(FileExistsError):
        empty_store.save(second)
    assert empty_store.load().num_features == first.num_features

    empty_store.save(second, overwrite=True)
    loaded = empty_store.load()
    assert (loaded.stop_words, loaded.idf.tolist()) == (
        second.stop_words,
        second.idf.tolist(),
    )
    assert loaded.forest.to_nodes().equals(second.forest.to_nodes())


def test_interrupted_publish_keeps_previous_model(empty_store):
    first_id = empty_store.publish(made_up.make_keyword_model("grr"))
    orphaned_trees_df = empty_store.trees(first_id).withColumn(
        "model_id", F.col("model_id") + 1
    )
    orphaned_trees_df.write.mode("append").parquet(
        f"{empty_store.path}/forest_trees.parquet"
    )
    assert empty_store.load().model_id == first_id

    empty_store.publish(made_up.make_keyword_model("boo"))
    assert len(empty_store.load().forest.root) == 1


def test_loads_last_published_model_despite_clock_rollback(empty_store):
    empty_store.publish(made_up.make_keyword_model("grr"), made_up.timestamp_at(0))
    latest_id = empty_store.publish(
        made_up.make_keyword_model("boo"), made_up.timestamp_at(0) - timedelta(days=1)
    )
    assert empty_store.load().model_id == latest_id


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda node: node.withField("left_child", node["left_child"] + 9), "lacks"),
        (lambda node: node.withField("slot", node["slot"] + 5000), "has no weight"),
        (
            lambda node: node.withField("count_1", -node["count_0"]),
            "no training weight",
        ),
    ],
)
def test_load_rejects_corrupt_model(
    spark, keyword_store, empty_store, damage, complaint
):
    empty_store.publish(keyword_store.load())
    corrupt_trees_df = keyword_store.trees(1).withColumn(
        "nodes", F.transform("nodes", damage)
    )
    corrupt_trees_df.write.mode("overwrite").parquet(
        f"{empty_store.path}/forest_trees.parquet"
    )
    with pytest.raises(ModelError, match=complaint):
        empty_store.load()


def test_empty_stop_word_list_round_trips(empty_store):
    empty_store.publish(replace(made_up.make_keyword_model("grr"), stop_words=()))
    assert empty_store.load().stop_words == ()
