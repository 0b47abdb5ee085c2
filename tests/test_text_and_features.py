"""Check that tokens, terms, hash slots and weights match the equivalent MLlib stages."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from tests import awkward_rows, made_up
from tests.comparing import sorted_rows
from tonewatch.functions import decisions, text
from tonewatch.operators import features, labels, vocabulary
from tonewatch.sources import tables


@pytest.fixture(scope="module")
def texts(spark):
    """Return edge-case texts and all short strings over a few letters and whitespace characters."""
    alphabet = "aÜ \t\n\xa0"
    short_texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    all_texts = (
        [content for content in awkward_rows.TEXTS if content is not None]
        + short_texts
        + ["İ ΟΔΟΣ ΣΑΣ"]
    )
    return made_up.make_df(
        spark, "comment_id bigint, content string", list(enumerate(all_texts))
    )


def test_terms_hash_to_expected_slots(spark):
    expected_slots = {
        "": 13372,
        "a": 6467,
        "ab": 6919,
        "abc": 7976,
        "good": 6168,
        "über": 2954,
    }
    terms_df = made_up.make_df(
        spark, "term string", [(term,) for term in expected_slots]
    )
    assert dict(features.with_slot(terms_df, "term").collect()) == expected_slots


def test_spark_stop_words_match_supplied_list(spark, data_dir):
    assert tables.english_stop_words() == tables.read_stop_words(spark, data_dir)


def test_rare_words_are_joined_when_vocabulary_exceeds_broadcast_limit(texts):
    expected_df = vocabulary.top_tfidf_words(texts, ["the"])
    actual_df = vocabulary.top_tfidf_words(texts, ["the"], common_words=5)
    assert sorted_rows(actual_df) == sorted_rows(expected_df)


@pytest.mark.parametrize(
    ("column", "order"),
    [("indexed_label", "frequencyDesc"), ("alphabetical_index", "alphabetAsc")],
)
def test_label_indexes_match_mllib(spark, column, order):
    labels_df = made_up.make_df(
        spark, "label int", [(label,) for label in (1, 1, 1, 0, 0, 2, 10, -1)]
    )
    indexer = StringIndexer(inputCol="label", outputCol=column, stringOrderType=order)
    actual_df = labels.with_label_indexes(labels_df).select("label", column)
    assert sorted_rows(actual_df) == sorted_rows(
        indexer.fit(labels_df).transform(labels_df)
    )


def test_response_label_uses_rounded_probability(spark):
    boundary_scores = [math.nextafter(0.5005, 0), 0.5005, math.nextafter(0.5005, 1)]
    scores_df = made_up.make_df(
        spark, "score double", [(p,) for p in [0.0, 0.5, 0.501, 1.0, *boundary_scores]]
    )
    for row in scores_df.select(
        "score", *decisions.response_columns(F.col("score"))
    ).collect():
        assert row.hate_probability == round(row.score, 3)
        assert row.label == (
            "Toxic comment" if row.hate_probability > 0.5 else "Normal comment"
        )
