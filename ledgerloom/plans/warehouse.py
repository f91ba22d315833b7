"""Stored tables: partitioned loads, refreshable summaries, layouts, views, nightly chain.

These jobs replace a database's indexes, materialized views and stored
procedures with table layouts Spark can exploit:

* month-partitioned folders give partition pruning (``PartitionFilters``);
* files range-ordered by sku give Parquet min/max skipping on sku lookups;
* tables bucketed and sorted on ``order_id`` join without any exchange;
* temporary views name each reporting layer.

Every table is written under a fresh run folder, so no job overwrites data it
is reading. Partitioned writes are range-partitioned on (partition column, a
unique key) first, so one large month is spread over many tasks and files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start
from ledgerloom.plans.lines import COUNTED_LINES_SQL, LINE_COLUMNS, counted_lines, order_net
from ledgerloom.session import cut_lineage, new_run_dir, table

ORDER_MONTH = "order_month"


def _with_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(ORDER_MONTH, month_start("order_ts"))


def write_partitioned(df: DataFrame, path: str, by: str, key: str, mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by ``by``; only partitions present in ``df`` are replaced.

    Dynamic partition overwrite makes a reload of a batch replace exactly the
    partitions the batch holds, so a rerun of the same batch changes nothing.
    """
    (
        df.repartitionByRange(F.col(by), F.col(key))
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, by: str = ORDER_MONTH) -> DataFrame:
    """Read a month-partitioned table with the partition column typed as a date."""
    return spark.read.parquet(path).withColumn(by, F.col(by).cast("date"))


# --- orders by month -------------------------------------------------------------------------

RELOAD_MONTHS = (dt.date(2024, 3, 1), dt.date(2024, 4, 1))


def month_range_filter(col: str, months: tuple[dt.date, ...]) -> F.Column:
    """``col`` falls in one of the given months (a range predicate the scan can use)."""
    cond = F.lit(False)
    for m in months:
        end = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        cond = cond | ((F.col(col) >= F.lit(dt.datetime(m.year, m.month, 1)))
                       & (F.col(col) < F.lit(dt.datetime(end.year, end.month, 1))))
    return cond


def load_orders_monthly(orders: DataFrame, path: str, reload_months=RELOAD_MONTHS) -> DataFrame:
    """Load orders by month, reload a batch of months, and summarize the stored table."""
    write_partitioned(_with_month(orders), path, ORDER_MONTH, "order_id")
    batch = orders.where(month_range_filter("order_ts", reload_months))
    write_partitioned(_with_month(batch), path, ORDER_MONTH, "order_id")
    stored = read_partitioned(orders.sparkSession, path)
    return stored.groupBy(ORDER_MONTH).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").alias("total_amount"))


def load_orders_by_month(spark: SparkSession, base: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'orders_by_month')}/orders"
    return load_orders_monthly(table(spark, base, "shop_orders"), path)


LOAD_ORDERS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month, count(*) AS n_orders, sum(total_amount) AS total_amount
FROM shop_orders GROUP BY 1
"""


# --- refreshable monthly summary --------------------------------------------------------------

REFRESH_MONTHS = (dt.date(2025, 11, 1), dt.date(2025, 12, 1))
SUMMARY_COLUMNS = ("store_id", "n_orders", "n_lines", "net_revenue")


def monthly_store_summary(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, lines and net revenue per order month and store."""
    return (
        order_net(lines, orders, "store_id", "order_ts")
        .groupBy(month_start("order_ts").alias(ORDER_MONTH), "store_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("n_lines").alias("n_lines"),
             F.sum("net").alias("net_revenue"))
    )


class MonthlySummary:
    """A month-partitioned summary table registered in the session catalog."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.name = f"monthly_summary_{uuid.uuid4().hex[:10]}"
        spark.sql(
            f"CREATE TABLE {self.name} (store_id INT, n_orders BIGINT, n_lines BIGINT, "
            f"net_revenue DOUBLE, {ORDER_MONTH} DATE) USING parquet PARTITIONED BY ({ORDER_MONTH}) "
            f"LOCATION '{path}'"
        )

    def store(self, summary: DataFrame) -> None:
        """Write all months (dynamic overwrite of the months present)."""
        summary.select(*SUMMARY_COLUMNS, ORDER_MONTH).repartitionByRange(ORDER_MONTH, "store_id") \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(self.name)

    def refresh(self, lines: DataFrame, orders: DataFrame, months) -> None:
        """Recompute the given months; a month with no rows left loses its partition.

        The months are computed together, once. Each month is a static-partition overwrite, which replaces the month's
        folder with exactly the recomputed rows, none included.
        """
        period = orders.where(month_range_filter("order_ts", tuple(months)))
        fresh = cut_lineage(monthly_store_summary(lines, period))
        view = f"{self.name}_fresh"
        fresh.createOrReplaceTempView(view)
        for m in months:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name} PARTITION ({ORDER_MONTH} = DATE '{m.isoformat()}') "
                f"SELECT {', '.join(SUMMARY_COLUMNS)} FROM {view} WHERE {ORDER_MONTH} = DATE '{m.isoformat()}'"
            )

    def read(self) -> DataFrame:
        return read_partitioned(self.spark, self.path).select(ORDER_MONTH, *SUMMARY_COLUMNS)


def refresh_summary(lines: DataFrame, orders: DataFrame, path: str, months=REFRESH_MONTHS) -> DataFrame:
    """Store the monthly summary, refresh the given months, return the stored table."""
    summary = MonthlySummary(orders.sparkSession, path)
    summary.store(monthly_store_summary(lines, orders))
    summary.refresh(lines, orders, months)
    return summary.read()


def refresh_monthly_summary(spark: SparkSession, base: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'monthly_summary')}/summary"
    return refresh_summary(table(spark, base, "order_lines"), table(spark, base, "shop_orders"), path)


REFRESH_MONTHLY_SUMMARY_SQL = f"""
WITH {COUNTED_LINES_SQL}
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month, store_id, count(DISTINCT order_id) AS n_orders,
       count(*) AS n_lines, sum(line_net) AS net_revenue
FROM counted GROUP BY ALL
"""


# --- partitioned layout -----------------------------------------------------------------------

LOOKUP_MONTH = dt.date(2024, 11, 1)
PARTITIONED_COLUMNS = ("order_id", "account_ref", "store_id", "status", "order_ts", "total_amount")


def month_lookup(orders: DataFrame, path: str, month: dt.date = LOOKUP_MONTH) -> DataFrame:
    """Store orders by month, then read one month; the filter prunes to its folder."""
    write_partitioned(_with_month(orders), path, ORDER_MONTH, "order_id")
    stored = orders.sparkSession.read.parquet(path)
    return stored.where(F.col(ORDER_MONTH) == F.lit(month)).select(*PARTITIONED_COLUMNS)


def layout_orders_partitioned(spark: SparkSession, base: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'orders_partitioned')}/orders"
    return month_lookup(table(spark, base, "shop_orders"), path)


LAYOUT_ORDERS_PARTITIONED_SQL = """
SELECT order_id, account_ref, store_id, status, order_ts, total_amount FROM shop_orders
WHERE order_ts >= TIMESTAMP '2024-11-01' AND order_ts < TIMESTAMP '2024-12-01'
"""


# --- sorted layout ------------------------------------------------------------------------------

LOOKUP_SKU = "GIFT-25"


def write_sorted(df: DataFrame, path: str, by: str, tiebreak: tuple[str, ...], n_files: int | None = None) -> None:
    """Write files holding consecutive, non-overlapping ranges of ``by``, sorted within.

    Range partitioning on ``by`` plus tie-breakers lets a very frequent value
    span several consecutive files instead of one oversized file.
    """
    cols = [F.col(by), *[F.col(c) for c in tiebreak]]
    parts = df.repartitionByRange(n_files, *cols) if n_files else df.repartitionByRange(*cols)
    parts.sortWithinPartitions(*cols).write.mode("overwrite").parquet(path)


def sku_lookup(lines: DataFrame, path: str, sku: str = LOOKUP_SKU) -> DataFrame:
    """Store lines range-ordered by sku, then look one sku up in the stored files."""
    write_sorted(lines, path, "sku", ("order_id", "line_no"))
    return lines.sparkSession.read.parquet(path).where(F.col("sku") == sku).select(*LINE_COLUMNS)


def layout_lines_sorted(spark: SparkSession, base: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'lines_sorted')}/lines"
    return sku_lookup(table(spark, base, "order_lines"), path)


LAYOUT_LINES_SORTED_SQL = "SELECT * FROM order_lines WHERE sku = 'GIFT-25'"


# --- bucketed layout ------------------------------------------------------------------------------

N_BUCKETS = 64


def save_bucketed(df: DataFrame, name: str, path: str, key: str, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Save ``df`` as a catalog table bucketed and sorted on ``key`` at ``path``, with one file for each bucket."""
    df.repartition(n_buckets, key).write.mode("overwrite").option("path", path).bucketBy(n_buckets, key).sortBy(key).saveAsTable(name)
    return df.sparkSession.table(name)


def bucketed_order_totals(lines: DataFrame, orders: DataFrame, out_dir: str) -> DataFrame:
    """Per order with counted lines: store, line count and net, from co-bucketed tables.

    Both tables are bucketed on ``order_id`` into the same number of buckets,
    so de-duplication, join and aggregation run bucket by bucket with no
    exchange of rows.
    """
    tag = uuid.uuid4().hex[:10]
    o = save_bucketed(orders, f"orders_bucketed_{tag}", f"{out_dir}/orders", "order_id")
    ln = save_bucketed(lines.select(*LINE_COLUMNS), f"lines_bucketed_{tag}", f"{out_dir}/lines", "order_id")
    kept = ln.where((F.col("line_status") != "void") & F.col("unit_price").isNotNull()).distinct()
    # A merge join reads both sides bucket by bucket; it is asked for
    # explicitly so a small test table is not broadcast instead.
    joined = kept.join(o.select("order_id", "store_id").hint("merge"), "order_id")
    net = F.col("qty") * F.col("unit_price") * (F.lit(1.0) - F.coalesce(F.col("discount_pct"), F.lit(0.0)))
    return joined.groupBy("order_id", "store_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(net).alias("net_amount"))


def layout_bucketed_join(spark: SparkSession, base: str) -> DataFrame:
    return bucketed_order_totals(table(spark, base, "order_lines"), table(spark, base, "shop_orders"),
                                 new_run_dir(spark, "bucketed"))


LAYOUT_BUCKETED_JOIN_SQL = f"""
WITH {COUNTED_LINES_SQL}
SELECT order_id, store_id, count(*) AS n_lines, sum(line_net) AS net_amount FROM counted GROUP BY ALL
"""


# --- reporting views --------------------------------------------------------------------------------

VIEW_LINE_NET = "reporting_line_net"
VIEW_ORDER_NET = "reporting_order_net"
VIEW_ACCOUNT_MONTH = "reporting_account_month"


def publish_views(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Register the three reporting layers as views and query the top one by name.

    ``reporting_line_net`` holds counted lines with their net,
    ``reporting_order_net`` one row per order on top of it, and
    ``reporting_account_month`` one row per account key and month on top of
    that. Spark expands the views into one plan, so the layers cost nothing
    at query time.
    """
    spark = orders.sparkSession
    counted_lines(lines, orders, "account_ref", "order_ts").createOrReplaceTempView(VIEW_LINE_NET)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {VIEW_ORDER_NET} AS "
        f"SELECT order_id, account_ref, order_ts, count(*) AS n_lines, sum(line_net) AS net "
        f"FROM {VIEW_LINE_NET} GROUP BY order_id, account_ref, order_ts"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {VIEW_ACCOUNT_MONTH} AS "
        f"SELECT upper(trim(account_ref)) AS account_key, trunc(to_date(order_ts), 'MM') AS order_month, "
        f"count(*) AS n_orders, sum(net) AS net_revenue "
        f"FROM {VIEW_ORDER_NET} GROUP BY upper(trim(account_ref)), trunc(to_date(order_ts), 'MM')"
    )
    return spark.table(VIEW_ACCOUNT_MONTH)


def publish_reporting_views(spark: SparkSession, base: str) -> DataFrame:
    return publish_views(table(spark, base, "order_lines"), table(spark, base, "shop_orders"))


PUBLISH_REPORTING_VIEWS_SQL = f"""
WITH {COUNTED_LINES_SQL}
SELECT upper(trim(account_ref)) AS account_key, CAST(date_trunc('month', order_ts) AS DATE) AS order_month,
       count(DISTINCT order_id) AS n_orders, sum(line_net) AS net_revenue
FROM counted GROUP BY ALL
"""
