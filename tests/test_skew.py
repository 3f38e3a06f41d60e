"""The balanced join equals the plain join, with and without hot keys."""

import pytest
from pyspark.sql import functions as F

from registry_lake.operators.partitioning import spread
from registry_lake.operators.skew import balanced_join, hot_keys, key_stats


def _value(v):
    return v.toJson() if hasattr(v, "toJson") else v


def _rows(df):
    return sorted((tuple(_value(v) for v in r) for r in df.collect()), key=repr)


def test_hot_keys_are_split_out_and_results_equal(spark):
    # made-up requests: key "hot" holds most rows, one null key, a key with no match
    left = spark.createDataFrame(
        [(i, "hot") for i in range(60)] + [(100 + i, f"k{i}") for i in range(20)]
        + [(200, None), (201, "missing")], "request_id bigint, k string")
    right = spark.createDataFrame([("hot", 1), ("k3", 2), ("k7", 3), ("k7", 4)], "rk string, v int")
    hot = hot_keys(key_stats(left, F.col("k")), parts=10)
    assert [tuple(r) for r in hot.collect()] == [("hot", 8)]
    for how in ("left", "inner"):
        plain = left.join(right, left["k"] == right["rk"], how)
        split = balanced_join(left, right, F.col("k"), "rk", how, parts=10)
        assert _rows(split.select(*plain.columns)) == _rows(plain)


def test_empty_sides(spark):
    left = spark.createDataFrame([], "request_id bigint, k string")
    right = spark.createDataFrame([("a", 1)], "rk string, v int")
    assert balanced_join(left, right, F.col("k"), "rk").collect() == []
    some = spark.createDataFrame([(1, "a"), (2, None)], "request_id bigint, k string")
    assert _rows(balanced_join(some, right.limit(0), F.col("k"), "rk")) == [
        (1, "a", None, None), (2, None, None, None)]


def test_building_typed_saves_shuffles_nothing(spark, data_dir):
    from registry_lake.plans import reports

    spark.sparkContext.setJobGroup("building", "building")
    reports.conform_schema(spark, f"{data_dir}/sf0.001")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    # only Parquet schemas are read; a shuffle would give a job a second stage
    assert all(len(tracker.getJobInfo(job).stageIds) == 1
               for job in tracker.getJobIdsForGroup("building"))


@pytest.mark.parametrize("least_bits", [8, 1 << 23])
def test_key_sets_keep_and_drop_exactly(spark, monkeypatch, least_bits):
    from registry_lake.operators import keysets

    # with 8 bits, most rows pass the bitmap by chance
    monkeypatch.setattr(keysets, "LEAST_BITS", least_bits)
    monkeypatch.setattr(keysets, "BITS_PER_KEY", 1)
    rows = [(str(i) if i % 10 else None, i, "x") for i in range(200)]
    table = spark.createDataFrame(rows, "partida_registral string, _slot int, _may string")
    keys = spark.createDataFrame([(str(i) if i else None,) for i in range(0, 300, 3)] * 2, "id string")
    kept = keysets.keep_keys(table, keys, keys_column="id")
    left = keysets.drop_keys(table, keys, keys_column="id")
    assert kept.columns == left.columns == table.columns
    matching = [r for r in rows if r[0] and r[1] % 3 == 0]
    assert _rows(kept) == sorted(matching, key=repr)
    assert _rows(left) == sorted(set(rows) - set(matching), key=repr)
    numbers = spark.createDataFrame([(3,), (6,)], "partida_registral int")
    assert keysets.keep_keys(numbers, spark.range(5), keys_column="id").collect() == [(3,)]


def test_bitmaps_grow_with_the_keys_up_to_a_limit():
    from registry_lake.operators import keysets

    sizes = [keysets.bits_for(n) for n in (0, 10**6, 10**7, 10**12)]
    assert sizes == sorted(sizes) and sizes[0] == keysets.LEAST_BITS and sizes[-1] == keysets.MOST_BITS
    assert sizes[2] >= 16 * 10**7


def test_a_large_file_is_spread_over_more_tasks_than_cores(spark, scratch):
    spark.range(100_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text")).coalesce(1) \
        .write.parquet(f"{scratch}/one")
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k"}
    for name, size in sizes.items():
        spark.conf.set(name, size)
    rows = spread(spark.read.parquet(f"{scratch}/one"))
    tasks = len(rows.groupBy(F.spark_partition_id()).agg(F.max("text")).collect())
    for name in sizes:
        spark.conf.unset(name)
    assert tasks > spark.sparkContext.defaultParallelism
