"""Approximate figures stay inside their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.keys import account_key
from ledgerloom.plans.catalog import heavy_skus
from ledgerloom.plans.sketches import approx_buyers, approx_quantiles
from ledgerloom.session import table


def test_distinct_buyers_within_bound(spark, sf):
    orders = table(spark, sf, "shop_orders")
    exact = orders.groupBy("store_id", month_start("order_ts").alias("order_month")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_distinct(account_key()).alias("exact"))
    got = approx_buyers(orders).join(exact, ["store_id", "order_month", "n_orders"], "full").collect()
    assert len(got) == exact.count()
    for r in got:
        bound = 2 if r.exact < 20 else 0.1 * r.exact
        assert abs(r.n_buyers_approx - r.exact) <= bound, r


def test_quantiles_are_values_near_their_rank(spark, sf):
    orders = table(spark, sf, "shop_orders")
    got = {r.store_id: r for r in approx_quantiles(orders).collect()}
    values = {}
    for r in orders.where("total_amount IS NOT NULL").select("store_id", "total_amount").collect():
        values.setdefault(r.store_id, []).append(r.total_amount)
    for store, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[store].n == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[store][name]
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            target, slack = math.ceil(p * n), math.ceil(0.01 * n)
            assert positions and any(abs(pos - target) <= slack for pos in positions), (store, name)


def test_heavy_skus_meet_thresholds(spark, sf):
    lines = table(spark, sf, "order_lines")
    n = lines.count()
    exact = {r.sku: r.c for r in lines.groupBy("sku").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.sku: r.est_count for r in heavy_skus(lines).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.005 * n and abs(got[s] - exact[s]) <= 0.005 * n for s in got)
