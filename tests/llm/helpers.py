"""Shared test helpers: synthetic inputs, brute-force reference results and query plan checks."""

import random
from collections import Counter

from pyspark.sql import functions as F

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "id key rank rule verdict host path size draw copies epoch document words seed score version "
    "group vector shard segment n_tokens class_id"
).split()


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def random_words(seed, count):
    rng = random.Random(seed)
    return [f"w{rng.randrange(100_000)}" for _ in range(count)]


def expected_components(nodes, edges):
    """Map each node to (lowest node id in its connected component, degree)."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    degrees = Counter(node for edge in edges for node in edge)
    return {node: (roots[node], degrees[node]) for node in nodes}


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return any(
        keyword in executed_plan(df) for keyword in ("Python", "Arrow", "Pandas")
    )
