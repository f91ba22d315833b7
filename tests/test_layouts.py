"""Stored layouts: pruning, file ranges, exchange-free joins, partition reloads and refreshes."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerloom.plans import warehouse
from ledgerloom.session import new_run_dir, table


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_query_reads_only_its_folder(spark, sf):
    path = f"{new_run_dir(spark, 'test-part')}/orders"
    out = warehouse.month_lookup(table(spark, sf, "shop_orders"), path)
    plan = _plan(out)
    assert "PartitionFilters: [isnotnull(order_month" in plan and "2024-11-01" in plan
    folders = sorted(os.listdir(_local(path)))
    assert len([f for f in folders if f.startswith("order_month=")]) > 12


def test_sorted_files_hold_disjoint_sku_ranges(spark, sf):
    path = f"{new_run_dir(spark, 'test-sorted')}/lines"
    lines = table(spark, sf, "order_lines")
    warehouse.write_sorted(lines, path, "sku", ("order_id", "line_no"), n_files=6)
    ranges = []
    for f in sorted(glob.glob(os.path.join(_local(path), "*.parquet"))):
        skus = pq.read_table(f, columns=["sku"]).column("sku").to_pylist()
        assert skus == sorted(skus)
        ranges.append((skus[0], skus[-1]))
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo
    # Min/max statistics let a lookup skip every file whose range excludes the sku.
    holding = [r for r in ranges if r[0] <= "GIFT-25" <= r[1]]
    assert 1 <= len(holding) <= 2 < len(ranges)
    found = spark.read.parquet(path).where(F.col("sku") == "GIFT-25")
    assert "EqualTo(sku,GIFT-25)" in _plan(found)
    assert found.count() == lines.where(F.col("sku") == "GIFT-25").count()


def test_bucketed_join_has_no_exchange(spark, tiny):
    out = warehouse.bucketed_order_totals(table(spark, tiny, "order_lines"), table(spark, tiny, "shop_orders"),
                                          new_run_dir(spark, "test-bucketed"))
    assert "Exchange" not in _plan(out)
    assert out.count() > 0


def test_reloading_a_batch_replaces_only_its_months(spark, tiny):
    orders = table(spark, tiny, "shop_orders")
    path = f"{new_run_dir(spark, 'test-reload')}/orders"
    first = warehouse.load_orders_monthly(orders, path).collect()
    again = warehouse.load_orders_monthly(orders, path).collect()
    assert sorted(first) == sorted(again)
    untouched = os.path.join(_local(path), "order_month=2023-01-01")
    before = sorted(os.listdir(untouched))
    batch = orders.where(warehouse.month_range_filter("order_ts", warehouse.RELOAD_MONTHS))
    warehouse.write_partitioned(batch.withColumn("order_month", F.trunc(F.to_date("order_ts"), "month")),
                                path, "order_month", "order_id")
    assert sorted(os.listdir(untouched)) == before


def test_refresh_removes_months_that_became_empty(spark, tiny):
    lines, orders = table(spark, tiny, "order_lines"), table(spark, tiny, "shop_orders")
    path = f"{new_run_dir(spark, 'test-refresh')}/summary"
    summary = warehouse.MonthlySummary(spark, path)
    summary.store(warehouse.monthly_store_summary(lines, orders))
    dec = dt.date(2025, 12, 1)
    assert summary.read().where(F.col("order_month") == F.lit(dec)).count() > 0
    without_dec = orders.where(F.col("order_ts") < F.lit(dt.datetime(2025, 12, 1)))
    summary.refresh(lines, without_dec, [dt.date(2025, 11, 1), dec])
    assert summary.read().where(F.col("order_month") == F.lit(dec)).count() == 0
    expected = warehouse.monthly_store_summary(lines, without_dec)
    got = summary.read()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    assert expected.select(*got.columns).exceptAll(got).count() == 0
