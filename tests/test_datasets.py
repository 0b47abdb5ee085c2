"""Test row numbering, split boundaries, shuffling and train/test splits."""

import math
import random

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.comparing import run_sql, sorted_rows
from tonewatch.jobs import preparation
from tonewatch.operators import datasets, splits
from tonewatch.operators.datasets import SplitBoundaries
from tonewatch.plans import preparation as queries
from tonewatch.sources import comment_csv


def expected_members(records, boundaries):
    """Return each dataset's expected records by sorting and slicing each class."""
    classes = [
        sorted(record[:4] for record in records if record[3] == label)
        for label in (0, 1)
    ]
    slices = {
        "test": slice(boundaries.test_end),
        "train_1": slice(boundaries.test_end, boundaries.train_end),
        "train_2": slice(boundaries.test_end, None),
    }
    return {
        name: {*classes[0][part], *classes[1][part]} for name, part in slices.items()
    }


def in_shuffled_order(members, dataset_name):
    rows = sorted(
        (row for row in members if row[0] == dataset_name), key=lambda row: row[-1]
    )
    assert [row[-1] for row in rows] == list(range(len(rows)))
    return [row[1:-1] for row in rows]


def test_class_positions_handle_clustered_and_extreme_ids(spark):
    rng = random.Random(3)
    ids = [*range(2000), *range(2**63 - 500, 2**63), *range(-(2**63), 100 - 2**63)]
    rows = [
        (comment_id, int(rng.random() < 0.9))
        for comment_id in rng.sample(ids, len(ids))
    ]
    numbered = datasets.with_class_position(
        made_up.make_df(spark, "comment_id bigint, label int", rows)
    )
    actual = {
        row.comment_id: (row.position, row.group_size) for row in numbered.collect()
    }
    for label in (0, 1):
        sorted_ids = sorted(
            comment_id for comment_id, row_label in rows if row_label == label
        )
        assert all(
            actual[comment_id] == (n, len(sorted_ids))
            for n, comment_id in enumerate(sorted_ids)
        )


@pytest.mark.parametrize(
    "cuts", [SplitBoundaries(20, 80), SplitBoundaries(0, 0), SplitBoundaries(150, 1000)]
)
def test_written_datasets_match_shuffled_slices(spark, tmp_path, cuts):
    records = [
        (n % 7, n // 7 + 1, f'line\n"{n}"' if n % 50 else None, int(n % 4 == 0), "ok")
        for n in range(300)
    ]
    rejected = (8, 1, "x", None, "bad_label")
    (tmp_path / "test").mkdir()
    (tmp_path / "test" / "half-written.csv").write_text("Content,Label\nleft over,1\n")
    timestamped = [
        (*record, made_up.timestamp_at(0)) for record in [*records, rejected]
    ]
    df = made_up.make_df(spark, comment_csv.RECORD_SCHEMA, timestamped)
    result = preparation.build_datasets(df, str(tmp_path), cuts)

    assert result.label_counts == {0: 225, 1: 75}
    quarantine = spark.read.parquet(str(tmp_path / "records" / "outcome=quarantine"))
    assert sorted_rows(quarantine) == [(*rejected, made_up.naive_timestamp_at(0))]
    members = sorted_rows(result.members)
    for name, expected in expected_members(records, cuts).items():
        rows = in_shuffled_order(members, name)
        assert set(rows) == expected
        assert brute_force.read_csv_folder(tmp_path / name) == [row[2:] for row in rows]


def test_builds_datasets_from_uploaded_csv_files(spark, data_dir):
    uploads = run_sql("SELECT file_id, csv_text FROM comment_files", data_dir)
    records = [
        (file_id, record_no, *record)
        for file_id, text in sorted_rows(uploads)
        for record_no, record in enumerate(brute_force.parse_csv_records(text), start=1)
    ]
    test_end = sum(record[3] is not None for record in records) // 10
    members = sorted_rows(queries.build_datasets(spark, data_dir))
    for name, expected in expected_members(
        records, SplitBoundaries(test_end, 4 * test_end)
    ).items():
        assert set(in_shuffled_order(members, name)) == expected


def test_shuffle_randomizes_order_independently_of_partitioning(spark):
    df = spark.range(2000)
    first_df, second_df = (
        datasets.shuffle_within_groups(df.repartition(n), [], ["id"]) for n in (1, 7)
    )
    shuffled = sorted_rows(first_df)
    assert shuffled == sorted_rows(second_df)
    assert abs(np.corrcoef(np.transpose(shuffled))[0, 1]) < 0.1


def test_rejects_out_of_order_split_boundaries():
    with pytest.raises(ValueError, match="test_end <= train_end"):
        SplitBoundaries(5, 4)


def test_random_split_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(40_000).selectExpr(
        "id * 4096 AS comment_id", "int(id % 2) AS label"
    )
    split_pdf = (
        splits.split_randomly(df.repartition(3)).toPandas().sort_values("comment_id")
    )
    for subset in (split_pdf, split_pdf[:20_000], split_pdf[split_pdf.label == 1]):
        assert abs((subset.side == "test").sum() - 0.2 * len(subset)) < 2 * math.sqrt(
            len(subset)
        )
    assert splits.split_randomly(df).toPandas().side.tolist() == split_pdf.side.tolist()


def test_random_split_includes_each_valid_row_once(spark, data_dir):
    random_split = queries.random_split(spark, data_dir)
    hash_split = queries.hash_split(spark, data_dir)
    assert sorted_rows(random_split.drop("side")) == sorted_rows(
        hash_split.drop("bucket", "side")
    )
