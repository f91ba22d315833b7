"""Joins on hot keys return the rows of a plain join and spread the hot key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_per_key
from ledgerloom.session import fits_broadcast


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_rows", [0, 100])
def test_hot_missing_and_unknown_keys(spark, how, max_rows):
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.concat(F.lit("k"), F.col("id") % 50))
    rows = spark.range(3000).select("id", key.alias("k"))
    per_key = spark.createDataFrame([("hot", 1), ("k1", 2), ("k4", 3), ("unused", 4), (None, 5)], "k string, v int")
    got = join_per_key(rows, per_key, "k", how, max_rows)
    want = rows.join(per_key, "k", how)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_no_rows(spark):
    rows = spark.createDataFrame([], "k string, id int")
    per_key = spark.createDataFrame([("a", 1)], "k string, v int")
    assert join_per_key(rows, per_key, "k", "left", max_rows=0).count() == 0


def test_hot_key_spans_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(8000).select("id", F.lit("hot").alias("k"))
        joined = join_per_key(rows, spark.createDataFrame([("hot", 1)], "k string, v int"), "k", max_rows=0)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(sizes) == 8000 and max(sizes) < 2000


def test_broadcast_is_bounded_by_rows_and_bytes(spark):
    rows = spark.range(100).select(
        "id", F.array_repeat(F.lit("word"), 1000).alias("words"), F.struct(F.lit(None).cast("string").alias("a.b"), F.array("id").alias("ids")).alias("s"),
        F.create_map(F.lit("k"), F.lit(1.5)).alias("m")).withColumnRenamed("id", "an.id")
    assert fits_broadcast(rows)
    assert not fits_broadcast(rows, max_rows=99)
    assert not fits_broadcast(rows, max_bytes=1_000_000)  # 100 rows of 1,000 words, 12 bytes each
    assert fits_broadcast(rows, max_bytes=1_300_000)
    assert fits_broadcast(rows.limit(0), max_rows=0, max_bytes=0)
