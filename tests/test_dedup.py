"""Generic de-duplication operators on small frames with nulls and ties."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.operators.dedup import duplicate_groups, latest_per_key


def test_latest_per_key_uses_the_whole_order_and_counts_rows(spark):
    rows = [("a", 1, None, 10), ("a", 1, 5, 11), ("a", 0, 9, 12), ("b", 2, None, 20), ("b", 2, None, 21)]
    df = spark.createDataFrame(rows, "k string, rev int, ts int, id int")
    order = [F.col("rev"), F.col("ts").isNotNull(), F.col("ts"), F.col("id")]
    got = {r.k: (r.id, r.n) for r in latest_per_key(df, ["k"], order, count_as="n").collect()}
    assert got == {"a": (11, 3), "b": (21, 2)}


def test_duplicate_groups_match_null_with_null_only(spark):
    rows = [(1, "x", None), (2, "x", None), (3, "x", "e"), (4, None, None), (5, None, None)]
    df = spark.createDataFrame(rows, "id int, name string, email string")
    got = {r.id: (r.group_id, r.group_size) for r in
           duplicate_groups(df, "id", {"n": F.col("name"), "e": F.col("email")}).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 1), 4: (4, 2), 5: (4, 2)}
