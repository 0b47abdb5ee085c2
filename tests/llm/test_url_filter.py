"""Test the range join of URLs and rules against brute-force matching of every rule to every URL."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import with_conflicting_columns
from tonewatch.llm.url_filter import apply_url_rules

PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "host string, path string, verdict string"

EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "http://A.B",
    "http://a.b?q=/x",
    "http://a.b#/x",
    "http://a.b:80/x",
    "http://É.b/X\n/y",
    "http://.b./x",
    "x://b/x?next=http://c/",
    "http://" + "a." * 5_000 + "b/" + "x" * 100_000,
]


def brute_force_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("rules_per_host", [1_000, 4])
def test_nested_rules_match_across_ranges(spark, many_partitions, rules_per_host):
    rng = random.Random(2)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 2)))

    rules = [(*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(90)]
    pages = list(
        enumerate(
            ["https://" + "".join(make_host_and_path()) for _ in range(600)]
            + EDGE_CASE_URLS
        )
    )
    pages += [pages[0], pages[0], (None, "http://b/x")]
    result = apply_url_rules(
        with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)),
        spark.createDataFrame(rules + rules, RULE_SCHEMA),
        rules_per_host=rules_per_host,
    )
    expected = Counter(
        (page_id, *brute_force_verdict(url, rules)) for page_id, url in pages
    )
    assert Counter(map(tuple, result.collect())) == expected


def test_handles_edge_case_rules_and_ties(spark):
    rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("b", "/", None),
        ("C", None, "allow"),
        ("d", "/", "allow"),
        ("d", "/", "block"),
    ]
    pages = spark.createDataFrame(
        list(enumerate(["x://b/", "x://c", "x://d/", None])), PAGE_SCHEMA
    )
    result = apply_url_rules(
        pages, spark.createDataFrame(rules, RULE_SCHEMA), default="review"
    )
    verdicts = [row.verdict for row in sorted(result.collect())]
    assert verdicts == ["review", "allow", "block", "review"]
    no_rules_result = apply_url_rules(pages, spark.createDataFrame([], RULE_SCHEMA))
    assert {(row.rule, row.verdict) for row in no_rules_result.collect()} == {
        (None, "allow")
    }


def test_skewed_host_is_spread_across_partitions(spark, many_partitions):
    pages = spark.range(7_000).select(
        F.col("id").alias("page_id"), F.lit("x://a.b/").alias("url")
    )
    result = apply_url_rules(
        pages, spark.createDataFrame([("b", "/", "block")], RULE_SCHEMA)
    )
    partition_counts = (
        result.filter("verdict = 'block'")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 7_000
    assert max(count for _, count in partition_counts) < 2_000
