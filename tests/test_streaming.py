"""Streaming jobs give the batch result for any micro-batch split and across a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.operators.upsert import apply_changes
from ledgerloom.session import new_run_dir, table
from ledgerloom.streaming import jobs
from ledgerloom.streaming.replay import chunk_by_group, chunked, land_chunks, read_in_row_order


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _staged_changes(spark, base, n):
    changes = read_in_row_order(spark, f"{base}/order_changes.parquet")
    return chunked(changes, [F.col("_file"), F.col("_row")], n)


def test_change_upsert_any_split_and_restart(spark, tiny):
    expected = apply_changes(table(spark, tiny, "shop_orders"), table(spark, tiny, "order_changes"))
    staged = _staged_changes(spark, tiny, 6)
    results = []
    for files_per_batch, stops in ((1, (2, 4)), (1000, ())):
        run = new_run_dir(spark, "test-stream-upsert")
        landing, ckpt, updates = f"{run}/landing", f"{run}/ckpt", f"{run}/updates"
        start = 0
        for stop in (*stops, 6):
            land_chunks(staged, landing, range(start, stop))
            jobs.start_change_upsert(spark, landing, ckpt, updates, files_per_batch)
            start = stop
        results.append(jobs.snapshot_from_updates(spark, table(spark, tiny, "shop_orders"), updates))
    for r in results:
        _same(r, expected)


def test_change_dedup_keeps_each_change_once(spark, tiny):
    staged = _staged_changes(spark, tiny, 4)
    run = new_run_dir(spark, "test-stream-dedup")
    landing, ckpt, out = f"{run}/landing", f"{run}/ckpt", f"{run}/out"
    land_chunks(staged, landing, range(0, 2))
    jobs.start_change_dedup(spark, landing, ckpt, out)
    land_chunks(staged, landing, range(2, 4))
    jobs.start_change_dedup(spark, landing, ckpt, out)
    _same(spark.read.parquet(out), table(spark, tiny, "order_changes").distinct())


def test_hourly_totals_include_late_orders(spark, tiny):
    orders = table(spark, tiny, "shop_orders")
    staged = chunked(orders, [F.col("loaded_at"), F.col("order_id")], 4)
    run = new_run_dir(spark, "test-stream-hourly")
    landing, ckpt, updates = f"{run}/landing", f"{run}/ckpt", f"{run}/updates"
    land_chunks(staged, landing, range(0, 4))
    jobs.start_hourly_totals(spark, landing, ckpt, updates, files_per_batch=1)
    expected = orders.groupBy("store_id", F.date_trunc("hour", "order_ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("e_orders"), F.sum("total_amount").alias("e_total"))
    got = jobs.hourly_from_updates(spark, updates)
    assert got.count() == expected.count()
    diff = got.join(expected, ["store_id", "window_start"], "full").where(
        ~F.col("n_orders").eqNullSafe(F.col("e_orders"))
        | (F.abs(F.coalesce("total_amount", F.lit(0.0)) - F.coalesce("e_total", F.lit(0.0))) > 1e-6))
    assert diff.count() == 0


def test_stream_fails_on_tied_conflicting_changes(spark):
    import datetime as dt

    import pytest

    t0 = dt.datetime(2025, 1, 1)
    schema = ("change_id bigint, order_id bigint, seq bigint, op string, status string, "
              "total_amount double, changed_at timestamp_ntz, ingested_at timestamp_ntz")
    rows = [(1, 7, 5, "U", "paid", 1.0, t0, t0), (1, 7, 5, "U", "paid", 1.0, t0, t0),
            (2, 7, 5, "U", "shipped", 1.0, t0, t0), (3, 8, 1, "U", "paid", None, t0, t0)]
    run = new_run_dir(spark, "test-stream-tie")
    landing, ckpt, updates = f"{run}/landing", f"{run}/ckpt", f"{run}/updates"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(landing)
    jobs.start_change_upsert(spark, landing, ckpt, updates)
    orders = spark.createDataFrame([], "order_id bigint, account_ref string, store_id int, status string, "
                                       "total_amount double, order_ts timestamp_ntz")
    with pytest.raises(Exception, match="conflicting changes"):
        jobs.snapshot_from_updates(spark, orders, updates).collect()


def test_files_land_whole_and_in_order_in_few_chunks(spark):
    rows = [(f"f{(7 * i) % 30}", i) for i in range(30)] + [(f"f{i}", 100 + i) for i in range(30)]
    staged = chunk_by_group(spark.createDataFrame(rows, "file_name string, at int"), "file_name", [F.col("at")], 4).collect()
    chunk = {r.file_name: r._chunk for r in staged}
    assert len(staged) == 60 and all(chunk[r.file_name] == r._chunk for r in staged)
    assert [chunk[name] for name, _ in rows[:30]] == sorted([*range(4)] * 7 + [0, 1])
