"""Tests for the language and quality classifiers on held-out documents and edge cases."""

import math
from collections import Counter

import pytest

from tests.llm.helpers import executed_plan, random_words, with_conflicting_columns
from tonewatch.llm import language, quality, queries

EDGE_CASE_TEXTS = [None, "", " \n", "12 + 3 🙂"]


def test_language_accuracy_on_held_out_documents(spark, corpus_dir):
    predictions = queries.document_languages(spark, corpus_dir)
    held_out = predictions.filter("held_out").join(
        queries.read(spark, corpus_dir, "documents"), "doc_id"
    )
    rows = held_out.select("lang", "lang_pred", "score").collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.99 * len(rows) > 0
    assert all(0 <= row.score <= 1 for row in rows)


def test_filters_out_unknown_languages(spark, corpus_dir):
    documents = queries.read(spark, corpus_dir, "documents")
    model = language.fit(documents)
    unknown_texts = [
        "Съешь же ещё этих мягких булок",
        "吾輩は猫である",
        "xq7Zk9 wW0jJq kkxxzz",
    ]
    assert model.keep_identified(
        spark.createDataFrame(zip(unknown_texts), "text string")
    ).isEmpty()
    assert model.keep_identified(documents).count() >= 0.998 * documents.count()


def test_language_scores_match_naive_bayes_posteriors(spark):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return [
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        ]

    training_rows = [
        ("aa", "abab ab"),
        ("aa", "abab ab"),
        ("bb", "Bébé ba"),
        (None, "ab"),
        ("bb", None),
    ]
    model = language.fit(
        spark.createDataFrame(training_rows, "lang string, text string")
    )
    joint_probs = {}
    for lang, ngrams in {
        "aa": extract_ngrams("abab ab") * 2,
        "bb": extract_ngrams("Bébé ba"),
    }.items():
        counts, total = Counter(ngrams), len(ngrams) + 0.1 * language.BUCKETS
        joint_probs[lang] = 0.5 * math.prod(
            (counts[ngram] + 0.1) / total for ngram in extract_ngrams("Ba")
        )
    texts = ["Ba", "ab " * 1_000 + "bébé " * 100_000, *EDGE_CASE_TEXTS]
    documents = with_conflicting_columns(
        spark.createDataFrame(zip(texts), "text string")
    )
    short_pred, long_pred, *edge_case_preds = (
        row[0] for row in documents.select(model.identify()).collect()
    )
    best_lang = max(joint_probs, key=joint_probs.get)
    unknown_prob = language.UNKNOWN_ODDS / language.BUCKETS ** len(extract_ngrams("Ba"))
    assert short_pred == (
        best_lang,
        pytest.approx(
            joint_probs[best_lang] / sum(joint_probs.values(), unknown_prob), rel=1e-4
        ),
    )
    assert long_pred == ("bb", 1.0)
    assert edge_case_preds == [("und", 0.0)] * len(EDGE_CASE_TEXTS)
    filtered_docs = model.keep_identified(
        documents, min_score=0.999_999, wanted=("bb",)
    )
    assert executed_plan(filtered_docs).count("identify_language(") == 1
    assert (filtered_docs.columns, filtered_docs.count()) == (documents.columns, 1)


def test_language_ties_break_alphabetically_and_untrained_model_returns_und(spark):
    tied_docs = spark.createDataFrame(
        [("b", "same"), ("a", "same")], "lang string, text string"
    )
    assert tied_docs.select(language.fit(tied_docs).identify()).first()[0] == (
        "a",
        pytest.approx(0.5),
    )
    assert tied_docs.select(language.fit(tied_docs.limit(0)).identify()).first()[0] == (
        "und",
        0.0,
    )


def test_quality_recall_on_held_out_documents(spark, corpus_dir):
    scored = queries.document_quality(spark, corpus_dir).filter("held_out")
    rows = scored.join(queries.read(spark, corpus_dir, "labels"), "doc_id").collect()
    confusion_matrix = Counter((row.quality, row.predicted) for row in rows)
    assert (
        confusion_matrix[1, 1]
        >= 0.98 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert (
        confusion_matrix[0, 0]
        >= 0.8 * (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0
    )


def test_quality_scores_match_softmax_of_mean_embedding(spark):
    texts = [
        (" ", " !!! ")[doc_id % 2].join(random_words(doc_id, 30))
        for doc_id in range(40)
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (0, texts[0]),
        (None, "no id"),
        (99, "fine " * 300_000),
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(30)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
    ]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int")
    settings = quality.TrainingSettings(max_rows=20, min_steps=300)
    model = quality.fit(documents, labels_df, settings)
    refitted_model = quality.fit(
        documents.repartition(5), labels_df.repartition(3), settings
    )
    assert (model.embeddings == refitted_model.embeddings).all()

    scores = [row[0] for row in documents.select(model.score()).collect()]
    assert [round(score) for score in scores[:40]] == [1, 0] * 20
    for (_, text), score in zip(rows, scores, strict=True):
        features, weights = quality.extract_features(text or "")
        bad_logit, good_logit = (
            weights @ model.embeddings[features] @ model.output + model.bias
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(bad_logit - good_logit)), abs=1e-4
        )

    untrained = quality.fit(documents, labels_df.limit(0))
    assert {row[0] for row in documents.select(untrained.score()).collect()} == {0.5}
