"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import awkward_rows, made_up
from tonewatch.session import get_or_create_session
from tonewatch.sources import tables
from tonewatch.sources.model_store import ModelStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Allow one retry per task so that tests can simulate executor loss.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # The UTC+05:45 offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_or_create_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory):
    """Return a directory of the ``sf0.001`` tables with edge-case rows appended."""
    folder = tmp_path_factory.mktemp("tables")
    for name in [*tables.SCHEMAS, "saved_models", "forest_trees"]:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        edge_case_rows = awkward_rows.ROWS_BY_TABLE.get(name, [])
        rows = [
            dict(zip(table.column_names, row, strict=True)) for row in edge_case_rows
        ]
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def empty_store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "models"))


@pytest.fixture(scope="session")
def keyword_store(spark, tmp_path_factory):
    """Return a shared store whose only model flags the word ``grr``. Do not publish to it."""
    store = ModelStore(spark, str(tmp_path_factory.mktemp("keyword") / "models"))
    store.publish(made_up.make_keyword_model("grr"), made_up.timestamp_at(0))
    return store
