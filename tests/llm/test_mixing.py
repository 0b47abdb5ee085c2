"""Test source targets against a reference allocation, and sampling thresholds against a hash sort."""

import math
import random
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import executed_plan, uses_python_udf, with_conflicting_columns
from tonewatch.llm import frames
from tonewatch.llm.mixing import SourceMixer

SCHEMA = "doc_id bigint, source string, text string"


def allocate_budget(sizes, weights, budget):
    targets, remaining = {}, dict(weights)
    while remaining:
        rate = (budget - sum(targets.values())) / sum(remaining.values())
        capped = [
            source
            for source in remaining
            if rate * remaining[source] > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: rate * weight for source, weight in remaining.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        remaining = {
            source: weight
            for source, weight in remaining.items()
            if source not in capped
        }
    return targets


def test_nested_budgets_are_met_to_document_granularity(spark):
    rng = random.Random(3)
    sources = (
        ["big"] * 20_000
        + ["Tiny"] * 5
        + ["mid"] * 1_500
        + ["é"] * 4_000
        + [None] * 3_000
    )
    rows = [
        (n, source, "a\x0bb " * rng.randint(0, 9)) for n, source in enumerate(sources)
    ]
    rows.append((-1, "blank", " \t"))
    documents = spark.createDataFrame(rows, SCHEMA)
    mixer = SourceMixer(documents)
    shares = (0.1, 1.0, 5.0)
    report = mixer.report(mixer.plan(mixer.repeating_weights((1, 2, 3)), shares))
    assert not uses_python_udf(report)
    ordered_rows = report.orderBy(
        F.shiftrightunsigned(F.xxhash64(F.lit(42), "doc_id"), 4)
    ).collect()

    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(text.split())
    weights = {"Tiny": 1, "big": 2, "blank": 3, "mid": 1, "é": 2, None: 3}
    for share in shares:
        for source, target in allocate_budget(
            sizes, weights, share * sizes.total()
        ).items():
            source_rows = [
                row
                for row in ordered_rows
                if (row.share, row.source) == (share, source)
            ]
            assert (source_rows[0].source_size, source_rows[0].target) == (
                sizes[source],
                pytest.approx(target),
            )
            prefix_sums = accumulate([row.size for row in source_rows] * 3, initial=0)
            min_error = min(abs(total - round(target)) for total in prefix_sums)
            assert (
                abs(sum(row.taken for row in source_rows) - round(target))
                <= min_error + 1
            )
    copies = [
        [row.copies for row in ordered_rows if row.share == share] for share in shares
    ]
    assert all(low <= mid <= high <= 3 for low, mid, high in zip(*copies, strict=True))


def test_assigns_weights_in_source_order_without_a_global_window(spark):
    names = [f"{prefix}{i}" for prefix in ("", "a", "\uffee", "🙂") for i in range(500)]
    rows = [(doc_id, source, "word") for doc_id, source in enumerate([None, *names])]
    weights = SourceMixer(spark.createDataFrame(rows, SCHEMA)).repeating_weights(
        (1, 2, 3)
    )
    windows = [line for line in executed_plan(weights).splitlines() if "Window" in line]
    assert windows and all("_block" in window for window in windows)
    assert dict(weights.collect()) == dict(
        zip([*sorted(names), None], cycle((1, 2, 3)))
    )


def test_skewed_source_is_salted_when_plan_is_too_large_to_broadcast(
    spark, monkeypatch
):
    documents = spark.range(3_000).selectExpr(
        "id AS doc_id",
        "if(id < 2000, 'hot', string(id % 40)) AS source",
        "repeat('word ', int(id % 7)) AS text",
    )
    mixer = SourceMixer(documents)
    weights = mixer.repeating_weights((1, 2, 3))
    expected = sorted(mixer.report(mixer.plan(weights)).collect())
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    salted = mixer.report(mixer.plan(weights))
    assert "_salt" in executed_plan(salted)
    assert sorted(salted.collect()) == expected


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, 0])
def test_mix_upsamples_rows_and_preserves_columns(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, "a", "one\xa0word"),
        (1, "a", "one\xa0word"),
        (None, "a", "no id"),
        (2, "a", None),
        (3, "a", ""),
        (4, "unweighted", "long " * 200_000),
        (5, "negative", "x"),
    ]
    documents = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    weights = [("a", 1.0), ("a", None), ("negative", -1.0), ("absent", 9.0)]
    weights += [("a", math.nan), ("unweighted", math.inf)]
    mixer = SourceMixer(documents)
    mixed = mixer.mix(
        mixer.plan(spark.createDataFrame(weights, "source string, weight double"))
    )
    assert mixed.columns == documents.columns
    assert not uses_python_udf(mixed)
    actual = Counter((row.doc_id, row.epoch, row.key) for row in mixed.collect())
    n_rows = {1: 2, None: 1}
    assert actual == {
        (doc_id, epoch, "extra"): n_rows[doc_id]
        for doc_id in n_rows
        for epoch in range(3)
    }
