"""Tests for spaced-seed matching against brute-force alignment of every item and document."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.helpers import random_words, uses_python_udf, with_conflicting_columns
from tonewatch.llm import decontamination, frames, queries
from tonewatch.llm.decontamination import SeedSettings, find_overlaps
from tonewatch.sources import bloom

DOCUMENT_SCHEMA = "doc_id bigint, text string"
ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_overlaps(documents, items):
    overlaps = set()
    for (doc_id, doc_text), (item_id, item_text) in (
        (doc, item) for doc in documents for item in items
    ):
        doc_words, item_words = (
            re.findall(r"\w+", (text or "").lower()) for text in (doc_text, item_text)
        )
        for shift in (
            range(-len(item_words), len(doc_words)) if len(item_words) >= 8 else ()
        ):
            aligned_positions = range(
                max(shift, 0), min(len(doc_words), len(item_words) + shift)
            )
            matches = [
                pos
                for pos in aligned_positions
                if doc_words[pos] == item_words[pos - shift]
            ]
            windows = (
                [pos for pos in matches if start <= pos < start + 13]
                for start in matches
            )
            if overlap_positions := [
                pos
                for window in windows
                if len(window) >= min(11, len(item_words))
                for pos in window
            ]:
                overlaps.add(
                    (
                        doc_id,
                        item_id,
                        min(overlap_positions),
                        max(overlap_positions),
                        shift,
                    )
                )
    return overlaps


@pytest.mark.parametrize(
    ("max_broadcast_seeds", "broadcast_bytes"),
    [
        (decontamination.MAX_BROADCAST_SEEDS, frames.MAX_BROADCAST_BYTES),
        (0, frames.MAX_BROADCAST_BYTES),
        (0, 0),
    ],
)
def test_finds_every_window_with_two_substitutions(
    spark, monkeypatch, max_broadcast_seeds, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(8)
    passages = [random_words(length, length) for length in (7, 8, 12, 13, 40, 90)]

    def make_leaked_text(words, positions):
        mutated = [
            "other" if pos in positions else word.upper()
            for pos, word in enumerate(words)
        ]
        prefix, suffix = (
            random_words(rng.random(), rng.choice([0, 5])) for _ in range(2)
        )
        return rng.choice([" ", ",\n"]).join(prefix + mutated + suffix)

    texts = [
        make_leaked_text(passages[3], positions)
        for positions in combinations(range(13), 2)
    ]
    texts += [
        make_leaked_text(passages[3], rng.sample(range(13), 3)) for _ in range(20)
    ]
    texts += [
        make_leaked_text(words, positions)
        for words in passages
        for positions in ([], [3])
    ]
    for start in rng.choices(range(75), k=40):
        texts.append(
            make_leaked_text(passages[5][start : start + 30], rng.sample(range(30), 6))
        )
    documents = list(enumerate([*texts, texts[0] + " " + texts[0], None, ""]))
    items = list(enumerate([*map(" ".join, passages), " ".join(passages[4]), None, ""]))
    overlaps = find_overlaps(
        with_conflicting_columns(
            spark.createDataFrame(documents + documents[:3], DOCUMENT_SCHEMA)
        ),
        with_conflicting_columns(spark.createDataFrame(items + items, ITEM_SCHEMA)),
        max_broadcast_seeds=max_broadcast_seeds,
    )
    assert not uses_python_udf(overlaps)
    assert sorted(overlaps.collect()) == sorted(brute_force_overlaps(documents, items))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    seeds = spark.range(1_200_000).selectExpr("id", "xxhash64(id) AS seed")
    candidates = bloom.apply_bloom_filter(
        seeds, seeds.filter("id < 200000").select("seed")
    )
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 200000)", "count_if(id >= 200000)"
    ).first()
    assert not uses_python_udf(candidates)
    assert true_positives == 200_000
    assert false_positives < 100


def test_drops_long_document_with_leak_at_end(spark):
    passage = " ".join(random_words(1, 20))
    filler = "la " * 300_000
    rows = [(1, filler + passage), (2, filler), (3, None), (None, passage)]
    documents = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    overlaps = find_overlaps(
        documents, spark.createDataFrame([(None, passage)], ITEM_SCHEMA)
    )
    assert set(decontamination.contamination_report(documents, overlaps).collect()) == {
        (1, True, 1, 20),
        *((doc_id, False, 0, 0) for doc_id in (2, 3, None)),
    }
    clean_docs = decontamination.drop_contaminated(documents, overlaps)
    assert clean_docs.columns == documents.columns
    assert {row.doc_id for row in clean_docs.collect()} == {2, 3, None}


def test_detects_benchmark_leaks_in_sample_corpus(spark, corpus_dir):
    items = [row.text for row in queries.read(spark, corpus_dir, "benchmark").collect()]
    report = queries.benchmark_leaks(spark, corpus_dir)
    rows = report.join(queries.read(spark, corpus_dir, "documents"), "doc_id").collect()
    exact_match_ids = {
        row.doc_id for row in rows if any(item in row.text for item in items)
    }
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert len(flagged_ids) <= 1.1 * len(exact_match_ids)


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        SeedSettings(masks=("1111111", "111010111"))
