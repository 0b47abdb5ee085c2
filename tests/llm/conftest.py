"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tonewatch.session import ship_library

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings", "conversations")


@pytest.fixture(scope="session", autouse=True)
def importable_library(spark):
    ship_library(spark)


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def empty_corpus_dir(corpus_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        schema = pq.read_schema(f"{corpus_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def many_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 7)
    yield 7
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
