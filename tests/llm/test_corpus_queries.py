"""Tests for the corpus queries (SQL parity and empty input) and the end-to-end pipeline."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.comparing import assert_same_table, run_sql
from tests.llm.helpers import CONFLICTING_COLUMNS
from tonewatch.llm import queries, queries_sql
from tonewatch.sources import storage

SQL_BY_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.similar_documents: queries_sql.SIMILAR_DOCUMENTS,
}
QUERIES_WITHOUT_SQL = [
    queries.embedding_duplicates,
    queries.source_mix,
    queries.document_languages,
    queries.document_tokens,
    queries.page_texts,
    queries.document_quality,
    queries.benchmark_leaks,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_same_table(
        query(spark, corpus_dir).toArrow(), run_sql(SQL_BY_QUERY[query], corpus_dir)
    )


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_mix_is_deterministic_across_partitioning_and_task_retries(spark, corpus_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")

    def deduplicate_and_mix(documents):
        deduplicated = corpus_pipeline.drop_near_duplicates(
            spark, documents, corpus_dir
        )
        return sorted(
            corpus_pipeline.mix_sources(spark, deduplicated, corpus_dir).collect()
        )

    docs = queries.read(spark, corpus_dir, "documents")
    assert deduplicate_and_mix(
        docs.repartition(3).mapInArrow(fail_first_attempt, docs.schema)
    ) == deduplicate_and_mix(docs)


def test_each_stage_drops_expected_documents(spark, corpus_dir, tmp_path):
    tables = {
        name: pq.read_table(f"{corpus_dir}/{name}.parquet")
        for name in ("labels", "benchmark")
    }
    documents = pq.read_table(f"{corpus_dir}/documents.parquet")
    high_quality_ids = {
        row["doc_id"] for row in tables["labels"].to_pylist() if row["quality"]
    }
    benchmark_texts = tables["benchmark"]["text"].to_pylist()
    high_quality_texts = [
        row["text"]
        for row in documents.to_pylist()
        if row["doc_id"] in high_quality_ids
    ]
    words = " ".join(high_quality_texts).split()[::-1]
    clean_text = " ".join(words[:60_000])
    other_text = " ".join(words[60_000:60_400])
    # Synthetic documents use negative ids and are ordered by the stage that drops them (except -9).
    synthetic_docs = {
        -9: clean_text,
        -1: " | ".join(words[:200]),
        -2: None,
        -3: clean_text,
        -4: f"{clean_text} and so on",
        -5: f"{other_text} {benchmark_texts[0]}",
    }
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in synthetic_docs.items()]
    documents = pa.concat_tables(
        [documents, pa.Table.from_pylist(rows * 2, documents.schema)]
    )
    for name in CONFLICTING_COLUMNS:
        documents = documents.append_column(name, pa.repeat("extra", len(documents)))
    for name, table in (tables | {"documents": documents}).items():
        pq.write_table(table, tmp_path / f"{name}.parquet")

    docs = queries.read(spark, str(tmp_path), "documents")
    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        docs = storage.materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == documents.column_names
        id_counts_by_stage.append(
            Counter(docs.select("doc_id").toArrow()["doc_id"].to_pylist())
        )
    after_quality, *after_later_stages = (
        id_counts.keys() & synthetic_docs for id_counts in id_counts_by_stage
    )
    assert after_quality - {-2} == {-9, -3, -4, -5}
    assert after_later_stages[:3] == [{-9, -3, -4, -5}, {-9, -5}, {-9}]
    assert len(high_quality_ids - id_counts_by_stage[1].keys()) <= 0.02 * len(
        high_quality_ids
    )
    assert id_counts_by_stage[4].keys() < id_counts_by_stage[3].keys()
    assert max(
        count for doc_id, count in id_counts_by_stage[4].items() if doc_id >= 0
    ) in (2, 3)
