"""Distributed positions, NTILE buckets and exact percentiles against plain Python."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.operators.ranking import interpolated_quantiles, ntile_of_position, with_global_position


def test_positions_follow_the_total_order(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, v int").repartition(7)
    got = [(r.pos, r.v, r.id) for r in with_global_position(df, [F.col("v"), F.col("id")]).collect()]
    expected = [(p + 1, v, i) for p, (v, i) in enumerate(sorted((v, i) for i, v in rows))]
    assert sorted(got) == expected


def test_ntile_matches_sql(spark):
    for n in (1, 3, 9, 10, 11, 23, 100):
        df = spark.range(1, n + 1).withColumnRenamed("id", "pos")
        got = [r.b for r in df.select(ntile_of_position(F.col("pos"), F.lit(n), 10).alias("b")).orderBy("pos").collect()]
        sql = [r.b for r in spark.sql(f"SELECT ntile(10) OVER (ORDER BY id) AS b FROM range(1, {n + 1})").collect()]
        assert got == sql, n


def test_percentiles_match_numpy_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [(1 if rnd.random() < 0.6 else rnd.randint(2, 6), float(rnd.randint(0, 300)), i) for i in range(3000)]
    rows += [(7, 5.0, 10_000), (8, None, 10_001)]  # a one-value group and an all-null group
    df = spark.createDataFrame(rows, "g int, x double, id bigint").repartition(5)
    probs = {"p25": 0.25, "p50": 0.5, "p90": 0.9}
    got = {r.g: r for r in interpolated_quantiles(df, "g", "x", "id", probs).collect()}
    assert 8 not in got
    for g in {r[0] for r in rows if r[1] is not None}:
        xs = np.array([x for k, x, _ in rows if k == g and x is not None])
        assert got[g].n == len(xs)
        for name, p in probs.items():
            assert abs(got[g][name] - np.quantile(xs, p)) < 1e-9, (g, name)
