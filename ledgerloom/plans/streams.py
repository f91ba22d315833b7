"""Streaming jobs run end to end: land a table as arriving files, stream it, stop, resume.

Each job replays its input table into a landing folder in arrival order,
processes the first half of the chunks, stops, lands the rest and resumes
from the same checkpoint, then returns the sink's final content. The result
must equal the batch computation over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.changes import APPLY_ORDER_CHANGES_SQL
from ledgerloom.session import new_run_dir, table
from ledgerloom.streaming import jobs
from ledgerloom.streaming.replay import chunk_by_group, chunked, land_chunks, read_in_row_order

N_CHUNKS = 8
FILES_PER_BATCH = 4


def _path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _in_two_runs(staged: DataFrame, landing: str, n_chunks: int, run) -> None:
    """Land the first half of the chunks, run, land the rest, run again (a restart)."""
    half = n_chunks // 2
    land_chunks(staged, landing, range(0, half))
    run()
    land_chunks(staged, landing, range(half, n_chunks))
    run()


def stream_order_changes(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream_order_changes")
    changes = read_in_row_order(spark, _path(base, "order_changes"))
    staged = chunked(changes, [F.col("_file"), F.col("_row")], N_CHUNKS)
    landing, ckpt, updates = f"{run}/landing", f"{run}/checkpoint", f"{run}/updates"
    _in_two_runs(staged, landing, N_CHUNKS,
                 lambda: jobs.start_change_upsert(spark, landing, ckpt, updates, FILES_PER_BATCH))
    return jobs.snapshot_from_updates(spark, table(spark, base, "shop_orders"), updates)


def stream_landing_ingest(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream_landing_ingest")
    lines = read_in_row_order(spark, _path(base, "landing_lines"))
    # stored by chunk, so that landing one chunk reads no other
    chunk_by_group(lines, "file_name", [F.col("_file"), F.col("_row")], N_CHUNKS) \
        .sort("_chunk", "_file", "_row").write.partitionBy("_chunk").parquet(f"{run}/staged")
    staged = spark.read.parquet(f"{run}/staged")
    landing, ckpt, out = f"{run}/landing", f"{run}/checkpoint", f"{run}/ingested"
    _in_two_runs(staged, landing, N_CHUNKS,
                 lambda: jobs.start_landing_ingest(spark, landing, ckpt, out, FILES_PER_BATCH))
    return jobs.ingested_table(spark, out)


def _orders_by_arrival(spark: SparkSession, base: str) -> DataFrame:
    return chunked(table(spark, base, "shop_orders"), [F.col("loaded_at"), F.col("order_id")], N_CHUNKS)


def stream_hourly_order_totals(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream_hourly_order_totals")
    landing, ckpt, updates = f"{run}/landing", f"{run}/checkpoint", f"{run}/updates"
    _in_two_runs(_orders_by_arrival(spark, base), landing, N_CHUNKS,
                 lambda: jobs.start_hourly_totals(spark, landing, ckpt, updates, FILES_PER_BATCH))
    return jobs.hourly_from_updates(spark, updates)


def stream_hourly_totals_watermarked(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream_hourly_watermarked")
    landing, ckpt, out = f"{run}/landing", f"{run}/checkpoint", f"{run}/hourly"
    _in_two_runs(_orders_by_arrival(spark, base), landing, N_CHUNKS,
                 lambda: jobs.start_hourly_watermarked(spark, landing, ckpt, out, files_per_batch=FILES_PER_BATCH))
    return spark.read.parquet(out)


def stream_change_dedup(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "stream_change_dedup")
    changes = read_in_row_order(spark, _path(base, "order_changes"))
    staged = chunked(changes, [F.col("_file"), F.col("_row")], N_CHUNKS)
    landing, ckpt, out = f"{run}/landing", f"{run}/checkpoint", f"{run}/changes"
    _in_two_runs(staged, landing, N_CHUNKS,
                 lambda: jobs.start_change_dedup(spark, landing, ckpt, out, files_per_batch=FILES_PER_BATCH))
    return spark.read.parquet(out)


STREAM_ORDER_CHANGES_SQL = APPLY_ORDER_CHANGES_SQL

STREAM_HOURLY_ORDER_TOTALS_SQL = """
SELECT store_id, time_bucket(INTERVAL 1 HOUR, order_ts) AS window_start, count(*) AS n_orders,
       sum(total_amount) AS total_amount
FROM shop_orders GROUP BY ALL
"""

STREAM_CHANGE_DEDUP_SQL = "SELECT DISTINCT * FROM order_changes"
