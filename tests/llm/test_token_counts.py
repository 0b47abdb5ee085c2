"""Test prefix token counts against encoding each prefix with the ``tokenizers`` library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.helpers import random_words, with_conflicting_columns
from tonewatch.llm import queries, token_counts

TOKENIZER_JSON = token_counts.read_tokenizer(queries.TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
COUNTER = token_counts.PrefixCounter(TOKENIZER_JSON)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u200b'.!<|0sltrvemdé漢🙂\u0301\x00",
    *[
        "  ",
        "'ll",
        "'re",
        " the",
        "international",
        "ization",
        "2024",
        "...",
        "<|endoftext|>",
    ],
]


def encoded_length(text):
    return len(REFERENCE_TOKENIZER.encode(text, add_special_tokens=False))


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_prefix_counts_match_reference_tokenizer(text):
    expected = [encoded_length(text[:length]) for length in range(len(text) + 1)]
    assert COUNTER.prefix_counts(text).tolist() == expected


@pytest.mark.parametrize("limit", ["_MAX_UNITS", "_MAX_MOVES_AND_FITS"])
def test_cache_eviction_does_not_change_counts(monkeypatch, limit):
    monkeypatch.setattr(token_counts, limit, 3)
    for text in [" ".join(random_words(seed % 3, 20)) for seed in range(6)]:
        assert COUNTER.prefix_counts(text)[-1] == encoded_length(text)


def test_document_token_counts_match_reference_tokenizer(spark, corpus_dir):
    counts = queries.document_tokens(spark, corpus_dir)
    for row in counts.join(
        queries.read(spark, corpus_dir, "documents"), "doc_id"
    ).collect():
        assert (row.n_tokens, row.n_bytes) == (
            encoded_length(row.text),
            len(row.text.encode()),
        )
        assert row.over_limit == (row.chars_within_limit < len(row.text))


def test_edge_case_rows_and_budget_lookup_from_stored_prefix_counts(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "internationalization"),
        (None, "a" * 200_000),
        (2, ""),
    ]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    counts = token_counts.count_tokens(
        documents, TOKENIZER_JSON, [0, 1], keep_table=True
    )
    prefix_length = token_counts.longest_prefix("prefix_tokens", F.lit(1))
    assert counts.select(
        "doc_id", "n_tokens", "chars_within", prefix_length
    ).collect() == [
        (1, 0, [0, 0], 0),
        (2, 0, [0, 0], 0),
        (3, 2, [0, len("international")], len("international")),
        (None, encoded_length("a" * 200_000), [0, 4], 4),
        (2, 0, [0, 0], 0),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.read_tokenizer("word_bpe_49k.json")
