"""Spreading rows over the cores before CPU-bound per-row steps."""

from collections import Counter

from surveyforge.operators.partitioning import spread


def test_one_partition_is_spread_over_every_core_with_rows_kept(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = [(i % 3, f"t{i % 7}") for i in range(500)] + [(None, None)] * 5
    df = spark.createDataFrame(rows, "k int, text string").coalesce(1)
    out = spread(df)
    assert out.rdd.getNumPartitions() == cores
    assert Counter(out.collect()) == Counter(df.collect())


def test_hash_spread_on_keys_keeps_every_row(spark):
    df = spark.range(300).coalesce(1).selectExpr("id", "id % 2 AS split")
    out = spread(df, ["split", "id"])
    assert out.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in out.collect()) == list(range(300))


def test_enough_partitions_pass_through_unchanged(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(df) is df
