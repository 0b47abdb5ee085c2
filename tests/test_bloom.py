"""Test that the Bloom filter has no false negatives and a low false positive rate."""

from pyspark.sql import functions as F

from tonewatch.sources import bloom, storage


def collect_ids(df):
    return {row.id for row in df.collect()}


def test_loaded_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    # Match the load factor of a full-size filter holding 30 million members.
    monkeypatch.setattr(bloom, "_CELLS", 1 << 9)
    members = spark.range(0, 36_000, 10).selectExpr("int(id) AS id")
    matched_ids = collect_ids(bloom.apply_bloom_filter(spark.range(36_000), members))
    assert matched_ids >= set(range(0, 36_000, 10))
    assert len(matched_ids) - 3_600 < 0.035 * 32_400


def test_empty_filter_returns_no_rows_and_preserves_columns(spark):
    df = spark.range(50).selectExpr("'x' AS cell", "id")
    filtered = bloom.apply_bloom_filter(df, spark.range(0))
    assert (filtered.columns, filtered.count()) == (df.columns, 0)


def test_prunes_scan_when_ids_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(storage, "MAX_BROADCAST_IDS", 10)
    sparse_ids = spark.range(0, 20_000, 50)
    assert collect_ids(
        storage.prune_by_id_ranges(spark.range(20_000), sparse_ids)
    ) == collect_ids(sparse_ids)


def test_broadcast_size_is_close_to_bit_array_size(spark, monkeypatch):
    monkeypatch.setattr(bloom, "_CELLS", 1 << 12)
    broadcast_dfs, broadcast = [], F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or broadcast(df)
    )
    assert (
        bloom.apply_bloom_filter(spark.range(20_000), spark.range(20_000)).count()
        == 20_000
    )
    [table] = [df.toArrow() for df in broadcast_dfs]
    assert table.nbytes + 64 * table.num_rows < 1.2 * 8 * (1 << 12)


def test_large_id_set_is_broadcast_as_bloom_filter(spark, monkeypatch):
    broadcast_dfs, broadcast = [], F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or broadcast(df)
    )
    storage.prune_by_id_ranges(spark.range(10), spark.range(1_000_000))
    assert [df.count() for df in broadcast_dfs] == [1 << 15]
