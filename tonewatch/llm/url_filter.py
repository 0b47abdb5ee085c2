"""Allow or block URLs by host and path rules, using a sort-merge range join.

Reversing the domain labels turns ``www.example.com`` into ``com.example.www.``, so a host and its
subdomains form one key interval, and any two rule intervals are either nested or disjoint. URLs and
rules are sorted together and scanned in one pass, with a stack of the rules covering the current
key. Neither side is broadcast, so the blocklist can be as large as the crawl.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm import batches, frames

ALLOW = "allow"
BLOCK = "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 32
_NO_RULE = -1

# The result of matching a rule to a URL. Decisions are compared as tuples; the greatest applies.
_DECISION_COLUMNS = ["rank", "rule", "verdict"]


def _to_ascii_lowercase(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def url_host(url: Column | str) -> Column:
    """Extract the host from after the first ``://`` up to ``/``, ``?``, ``#`` or the end.

    Only ASCII letters are lowercased.
    """
    return _to_ascii_lowercase(
        F.regexp_extract(frames.sanitize_text(url), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path from after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(frames.sanitize_text(url), _HOST_AND_PATH_PATTERN, 2)


def _reversed_host() -> Column:
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))


def _prepare_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _to_ascii_lowercase(frames.sanitize_text("host")).alias("host"),
        frames.sanitize_text("path").alias("path"),
        "verdict",
    )
    rule = F.concat("host", "path")
    is_block = (F.col("verdict") == BLOCK).cast("int")
    rank = (
        F.shiftleft(F.length(rule).cast("long"), 32) + 2 * F.length("host") + is_block
    )
    return valid_rules.distinct().withColumns(
        {"key": _reversed_host(), "rule": rule, "rank": rank, "is_rule": F.lit(True)}
    )


class _ActiveRuleStack:
    """Stack of hosts whose interval contains the current key, with their rules indexed by path."""

    def __init__(self) -> None:
        self._stack: list[tuple[str, dict[int, dict[str, tuple]]]] = []

    def advance(self, key: str) -> None:
        while self._stack and not key.startswith(self._stack[-1][0]):
            self._stack.pop()

    def add(self, key: str, path: str, decision: tuple) -> None:
        if not self._stack or self._stack[-1][0] != key:
            self._stack.append((key, defaultdict(dict)))
        rules_by_path = self._stack[-1][1][len(path)]
        rules_by_path[path] = max(decision, rules_by_path.get(path, decision))

    def improve(self, path: str, decision: tuple) -> tuple:
        for _, rules_by_length in self._stack:
            for length, rules_by_path in rules_by_length.items():
                decision = max(decision, rules_by_path.get(path[:length], decision))
        return decision


def _match_sorted_rows(
    sorted_rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    active_rules = _ActiveRuleStack()
    for batch in sorted_rows:
        match_columns = batch.select(
            ["is_rule", "key", "path", *_DECISION_COLUMNS]
        ).to_pydict()
        decisions = []
        for is_rule, key, path, *decision in zip(*match_columns.values(), strict=True):
            active_rules.advance(key)
            if is_rule:
                active_rules.add(key, path, tuple(decision))
            else:
                decisions.append(active_rules.improve(path, tuple(decision)))
        urls = batch.filter(pc.invert(batch["is_rule"]))
        columns = {name: urls[name] for name in urls.column_names}
        for i, name in enumerate(_DECISION_COLUMNS):
            columns[name] = [decision[i] for decision in decisions]
        yield pa.record_batch(columns, schema=urls.schema)


def _partition_by_key_range(df: DataFrame) -> DataFrame:
    """Range-partition and sort by key, replicating each rule to all ranges its interval overlaps."""
    n_ranges = frames.get_shuffle_partitions(df)
    sample = frames.bounded_sample(
        df.select("key"), "key", n_ranges * _SAMPLES_PER_RANGE
    )
    sampled_keys = sorted(sample.toArrow()["key"].to_pylist())
    bounds = sampled_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]

    @F.arrow_udf("int")
    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds, key) for key in batches.to_python_strings(keys)],
            pa.int32(),
        )

    # Replacing a rule key's trailing "." with "/", the next character, gives the upper bound of its
    # interval. A URL key is a single point.
    end = F.when(F.col("is_rule"), F.regexp_replace("key", r"\.\z", "/")).otherwise(
        F.col("key")
    )
    assigned = df.withColumn(
        "range", F.explode(F.sequence(get_range_id("key"), get_range_id(end)))
    )
    return (
        assigned.repartitionById(n_ranges, "range")
        .drop("range")
        .sortWithinPartitions("key")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    id_column: str = "page_id",
    default: str = ALLOW,
    rules_per_host: int = 500_000,
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence, with ties
    broken by the longer host and then in favour of ``block``. If no rule matches, ``rule`` is null
    and the verdict is ``default``.

    A null URL or one without ``://`` has an empty host and path. Duplicate pages and null ids are
    preserved, and other columns are ignored. Rules with a missing host or an unknown verdict are
    ignored, and a null rule path matches every path.

    Each task holds at most about ``rules_per_host`` rules per host. If a host has more, the rules
    are split by hash across multiple passes, each of which keeps the best match found so far.
    """
    rule_rows = _prepare_rules(rules)
    # Salt the key to spread a skewed host across many ranges while staying within its interval.
    salt = F.concat(F.lit("/"), F.hex(F.xxhash64(id_column, "url")))
    parsed = pages.select(
        F.col(id_column).alias("id"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        salt.alias("key"),
    )
    urls = parsed.withColumns(
        {
            "key": F.concat(_reversed_host(), "key"),
            "is_rule": F.lit(False),
            "rank": F.lit(_NO_RULE).cast("long"),
            "rule": F.lit(None).cast("string"),
            "verdict": F.lit(default),
        }
    )
    [max_rule_count] = (
        rule_rows.groupBy("host").count().agg(F.zeroifnull(F.max("count"))).first()
    )
    n_passes = math.ceil(max_rule_count / rules_per_host)
    for pass_index in range(n_passes):
        pass_rules = rule_rows.filter(F.pmod(F.hash("rule"), n_passes) == pass_index)
        rows = urls.unionByName(pass_rules, allowMissingColumns=True)
        urls = _partition_by_key_range(rows).mapInArrow(
            _match_sorted_rows, rows.schema.toNullable()
        )
    return urls.select(F.col("id").alias(id_column), "host", "path", "rule", "verdict")
