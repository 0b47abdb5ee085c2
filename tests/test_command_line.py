"""End-to-end tests for the CLI commands and their options."""

import json
import os
import time

import pandas as pd
import pytest

from tests import made_up
from tests.comparing import sorted_rows
from tonewatch.cli.main import main
from tonewatch.streaming import labelled_data, strikes

SMALL_MODEL_ARGS = "--num-features 64 --num-trees 20 --max-depth 3"


@pytest.fixture
def command(spark, capsys):
    def run(cmd):
        main(cmd.split())
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout else None

    return run


@pytest.fixture
def work(spark, tmp_path):
    """Create a directory with pandas-written raw CSV, the same comments as Parquet, and requests."""
    (tmp_path / "raw").mkdir()
    rows = [row[1:3] for row in made_up.make_comment_rows()] + [
        ('a "b",\nc', 2),
        (None, 1),
    ]
    pd.DataFrame(rows, columns=["Content", "Label"]).to_csv(
        tmp_path / "raw/a.csv", index=False
    )
    made_up.make_comments_df(spark).write.parquet(f"{tmp_path}/comments")
    requests = [
        made_up.make_request(1, "grr"),
        made_up.make_request(2, "grr"),
        made_up.make_request(3, None),
    ]
    made_up.make_df(spark, "predict_requests", requests).write.parquet(
        f"{tmp_path}/requests"
    )
    return tmp_path


def test_pipeline_from_raw_csv_to_predictions(command, work):
    ingest_counts = command(f"ingest-csv --csv {work}/raw --output {work}/typed")
    assert ingest_counts == {"ok": 300, "bad_label": 1, "missing_content": 1}
    split_args = "--test-end 30 --train-end 130"
    build_result = command(
        f"build-datasets --csv {work}/raw --output {work} {split_args}"
    )
    assert sum(build_result["label_counts"].values()) == 301

    model_arg = f"--model {work}/model"
    format_arg = "--data-format csv"
    report = command(
        f"train --data {work}/train_1 {format_arg} {model_arg} --run-log {work}/log {SMALL_MODEL_ARGS}"
    )
    assert report["n_train"] + report["n_test"] == 200
    metrics = command(f"evaluate --data {work}/test {format_arg} {model_arg}")
    assert metrics["n_comments"] == 60
    assert metrics["auc"] > 0.95

    toxic, normal = command(f"predict {model_arg} --text grr --text yay")
    assert toxic["probability"][1] > normal["probability"][1]
    response_counts = command(
        f"score --requests {work}/requests {model_arg} --output {work}"
    )
    assert response_counts == {"ok": 2, "invalid": 1}


def test_retraining_runs_once_per_scheduled_time(command, work):
    cmd = f"retrain --data {work}/comments --model {work}/model --run-log {work}/log {SMALL_MODEL_ARGS}"
    report = command(f"{cmd} --clock 2025-03-03T12:00")
    assert report["n_train"] + report["n_test"] == 150
    assert command(f"{cmd} --clock 2025-03-03T19:00+02:00") is None


@pytest.mark.parametrize(
    "start",
    [
        "retrain --data {work}/typed/records/outcome=accepted",
        "retrain --data {work}/raw --data-format csv",
        "retrain-from-csv --csv {work}/raw --output {work}/cut",
    ],
)
def test_retraining_uses_only_csv_files_modified_before_cutoff(command, work, start):
    os.utime(work / "raw/a.csv", (made_up.timestamp_at(1).timestamp(),) * 2)
    (work / "raw/b.csv").write_text("Content,Label\ntoo late,1\n")
    command(f"ingest-csv --csv {work}/raw --output {work}/typed")
    cmd = f"{start.format(work=work)} --model {work}/model --run-log {work}/log {SMALL_MODEL_ARGS}"
    assert command(f"{cmd} --clock 2025-03-03T05:00") is None
    report = command(f"{cmd} --clock 2025-03-03T07:00")
    expected = (1, 180) if "--csv" in start else (None, 300)
    assert (report.get("n_files"), report["n_train"] + report["n_test"]) == expected
    assert command(f"predict --model {work}/model --text grr")


def test_missing_column_exits_with_clear_error(spark, command, work):
    made_up.make_comments_df(spark).drop("added_at").write.parquet(f"{work}/undated")
    with pytest.raises(SystemExit, match="has no column added_at"):
        command(
            f"retrain --data {work}/undated --model {work}/model --run-log {work}/log"
        )


def test_missing_model_exits_with_clear_error(command, work):
    with pytest.raises(SystemExit, match="has not been published"):
        command(
            f"score --requests {work}/requests --model {work}/none --output {work}/out"
        )


def test_blocking_thresholds_are_configurable(spark, command, work, keyword_store):
    common_args = f"--model {keyword_store.path} --output {work}/out --min-toxic 2"
    assert command(f"block-list --requests {work}/requests {common_args}") == {
        "n_users": 1
    }
    command(
        f"stream-strikes --source {work}/requests --checkpoint {work}/progress {common_args}"
    )
    blocked = strikes.block_table(spark, f"{work}/out").read()
    assert sorted_rows(blocked) == [(1, made_up.naive_timestamp_at(1), 2)]


def test_streaming_ingests_each_csv_file_once(spark, command, work):
    cmd = f"stream-ingest-csv --source {work}/raw --output {work}/out --checkpoint {work}/progress"
    command(cmd)
    (work / "raw/b.csv").write_text("Content,Label\nlater,1\n")
    command(cmd)
    ingest_log = labelled_data.receipt_table(spark, f"{work}/out").read()
    assert sorted_rows(ingest_log.select("n_records", "n_rejected")) == [
        (1, 0),
        (302, 2),
    ]


def test_predefined_queries_run_by_name(spark, command, data_dir, tmp_path):
    command(
        f"query --name label_counts --data-dir {data_dir} --output {tmp_path}/counts"
    )
    assert sum(
        spark.read.parquet(f"{tmp_path}/counts").toPandas().share
    ) == pytest.approx(1)
