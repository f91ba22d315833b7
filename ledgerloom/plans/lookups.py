"""Stored layouts for selective lookups: two sort orders in one table, and an index on an unsorted column."""

from __future__ import annotations

import datetime as dt
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import wall_clock
from ledgerloom.operators.ranking import with_global_position
from ledgerloom.session import new_run_dir, table

ROWS_PER_FILE = 4_000_000
#: Fewer files would leave little to skip.
LEAST_FILES = 64

# --- two ways to look up orders -----------------------------------------------------------------------

LOOKUP_ACCOUNT = "AC-0000000007"
LOOKUP_PERIOD = dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1)
LOOKUP_COLUMNS = ("order_id", "account_ref", "store_id", "status", "order_ts", "total_amount")


def interleaved(ranks: list[Column], bits: int) -> Column:
    """Position on a space-filling curve (Z-order) of a cell with the given ranks, each of ``bits`` bits."""
    place = F.lit(0).cast("bigint")
    for bit in range(bits):
        for n, rank in enumerate(ranks):
            place = place + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)).cast("bigint"), bit * len(ranks) + n)
    return place


def write_two_ways(rows: DataFrame, path: str, first: str, second: str, key: str, n_files: int | None = None) -> None:
    """Store each row once, so that a filter on either column needs about the square root of all files.

    The value ranges of both columns are cut into equally filled slices, whatever their distribution, and neighbouring
    cells of that grid share a file. A very frequent value spans several slices, ordered by the other column.
    """
    n = rows.count()
    bits = ceil(log2(max(n_files or LEAST_FILES, n / ROWS_PER_FILE)) / 2)
    placed = with_global_position(rows, [F.col(first), F.col(second), F.col(key)], "_first")
    placed = with_global_position(placed, [F.col(second), F.col(key)], "_second")
    slices = [F.floor((F.col(c) - 1) * 2 ** bits / max(n, 1)).cast("bigint") for c in ("_first", "_second")]
    cell = placed.withColumn("_cell", interleaved(slices, bits))
    (cell.repartitionByRange(4 ** bits, "_cell").sortWithinPartitions(first, second).drop("_first", "_second", "_cell")
     .write.parquet(path))


def in_period(start: dt.datetime, end: dt.datetime) -> Column:
    """Orders of the half-open period. Parquet files are skipped by their dates, but not by times without a zone."""
    days = F.col("order_day").between(F.lit(start.date()), F.lit(end.date()))
    return days & (F.col("order_ts") >= wall_clock(start)) & (F.col("order_ts") < wall_clock(end))


def store_orders_two_ways(orders: DataFrame, path: str) -> DataFrame:
    """Store orders for lookups by account and by period; adds ``order_day``."""
    write_two_ways(orders.withColumn("order_day", F.to_date("order_ts")), path, "account_ref", "order_ts", "order_id")
    return orders.sparkSession.read.parquet(path)


def layout_orders_two_ways(spark: SparkSession, base: str) -> DataFrame:
    """Orders of one account and orders of one month, from one stored table."""
    stored = store_orders_two_ways(table(spark, base, "shop_orders"), f"{new_run_dir(spark, 'orders_two_ways')}/orders")
    found = {"account": F.col("account_ref") == LOOKUP_ACCOUNT, "period": in_period(*LOOKUP_PERIOD)}
    account, period = (stored.where(condition).select(F.lit(name).alias("lookup"), *LOOKUP_COLUMNS) for name, condition in found.items())
    return account.unionByName(period)


LAYOUT_ORDERS_TWO_WAYS_SQL = """
SELECT 'account' AS lookup, order_id, account_ref, store_id, status, order_ts, total_amount FROM shop_orders WHERE account_ref = 'AC-0000000007'
UNION ALL
SELECT 'period', order_id, account_ref, store_id, status, order_ts, total_amount FROM shop_orders
WHERE order_ts >= TIMESTAMP '2025-03-01' AND order_ts < TIMESTAMP '2025-04-01'
"""


# --- history of one order --------------------------------------------------------------------------------

CHANGE_COLUMNS = ("change_id", "order_id", "seq", "op", "status", "total_amount", "changed_at", "ingested_at")


def write_indexed(rows: DataFrame, path: str, order: str, lookup: str, n_files: int | None = None) -> None:
    """Store ``rows`` in the order of one column, with a Bloom filter on another in each row group.

    A lookup on the second column then reads only row groups that may hold the value. Their minimum and maximum don't
    help, as every group spans nearly all values.
    """
    n = rows.count()
    files = n_files or max(LEAST_FILES, ceil(n / ROWS_PER_FILE))
    (rows.repartitionByRange(files, order).sortWithinPartitions(order).write
     .option(f"parquet.bloom.filter.enabled#{lookup}", "true")
     .option(f"parquet.bloom.filter.expected.ndv#{lookup}", str(max(1000, 2 * n // files)))
     .option(f"parquet.enable.dictionary#{lookup}", "false").parquet(path))


def change_history(changes: DataFrame, path: str, order_id: int | None = None) -> DataFrame:
    """All stored changes of one order, replays included; by default of the order with the most different changes."""
    write_indexed(changes.select(*CHANGE_COLUMNS), path, "ingested_at", "order_id")
    if order_id is None:
        most = changes.distinct().groupBy("order_id").count().orderBy(F.desc("count"), "order_id").first()
        order_id = most.order_id if most else None
    return changes.sparkSession.read.parquet(path).where(F.col("order_id") == F.lit(order_id)).select(*CHANGE_COLUMNS)


def order_change_lookup(spark: SparkSession, base: str) -> DataFrame:
    return change_history(table(spark, base, "order_changes"), f"{new_run_dir(spark, 'order_changes_indexed')}/changes")


ORDER_CHANGE_LOOKUP_SQL = """
SELECT * FROM order_changes WHERE order_id = (
  SELECT order_id FROM (SELECT DISTINCT * FROM order_changes) GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 1)
"""
