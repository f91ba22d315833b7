"""Figures of closed periods: the month-end close, buyer movement and stored buyer sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start, wall_clock
from ledgerloom.functions.keys import account_key
from ledgerloom.plans.warehouse import ORDER_MONTH, read_partitioned, write_partitioned
from ledgerloom.session import cut_lineage, new_run_dir, table

# --- month-end close ---------------------------------------------------------------------------

DAYS_TO_CLOSE = 3


def stored_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The month-partitioned table at ``path``, or None if nothing was ever stored there."""
    try:
        return read_partitioned(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def close_figures(orders: DataFrame, folder: str, days: int = DAYS_TO_CLOSE, as_of: dt.datetime | None = None) -> DataFrame:
    """Orders and amounts by month and store, as frozen when the month closed, and what came later.

    A month closes ``days`` days after its end. Its figures then go to ``folder/closed`` once and for all: a later run
    with more orders leaves them as they are, and whatever has changed since is an adjustment in ``folder/adjustments``,
    which each run writes anew under its own name. Months that are still open at ``as_of`` (the latest arrival, unless given)
    are reported, but not stored. ``folder`` must be used with one value of ``days`` only.
    """
    spark, closed_path = orders.sparkSession, f"{folder}/closed"
    month = month_start("order_ts")
    closes = F.date_add(F.add_months(month, 1), days).cast("timestamp_ntz")
    in_time = F.col("loaded_at") < closes
    figures = cut_lineage(orders.groupBy(month.alias(ORDER_MONTH), "store_id").agg(
        F.min(closes).alias("closes_at"), F.count_if(in_time).alias("n_closed"), F.coalesce(F.sum(F.when(in_time, F.col("total_amount"))), F.lit(0.0)).alias("closed_amount"),
        F.count_if(~in_time).alias("n_late"), F.coalesce(F.sum(F.when(~in_time, F.col("total_amount"))), F.lit(0.0)).alias("late_amount")))
    now = wall_clock(as_of or orders.agg(F.max("loaded_at")).first()[0] or dt.datetime.min)
    stored = stored_or_none(spark, closed_path)
    due = figures.where(F.col("closes_at") <= now).select("store_id", "n_closed", "closed_amount", ORDER_MONTH)
    if stored is not None:
        due = cut_lineage(due.join(stored.select(ORDER_MONTH).distinct(), ORDER_MONTH, "left_anti").select(due.columns))
    if not due.isEmpty():
        write_partitioned(due, closed_path, ORDER_MONTH, "store_id")
        stored = stored_or_none(spark, closed_path)

    frozen = figures.select(ORDER_MONTH, "store_id", "n_closed", "closed_amount").limit(0) if stored is None else stored
    frozen = frozen.select(ORDER_MONTH, "store_id", F.col("n_closed").alias("_n"), F.col("closed_amount").alias("_amount"))
    # a store may have its first order of a month after the close, or lose all of its orders later
    is_closed = F.col("closes_at").isNull() | (F.col("closes_at") <= now)
    nothing = lambda c: F.coalesce(c, F.lit(0))
    n, amount = (F.when(is_closed, nothing(f"_{a}")).otherwise(F.col(b)) for a, b in (("n", "n_closed"), ("amount", "closed_amount")))
    report = figures.join(frozen, [ORDER_MONTH, "store_id"], "full").select(
        ORDER_MONTH, "store_id", n.alias("n_closed"), amount.cast("double").alias("closed_amount"),
        (nothing("n_late") + nothing("n_closed") - n).alias("n_late"),
        (nothing("late_amount") + (nothing("closed_amount") - amount)).cast("double").alias("late_amount"))
    report = cut_lineage(report)
    run = now_name()
    report.where("n_late != 0 OR late_amount != 0").select(ORDER_MONTH, "store_id", "n_late", "late_amount").write.parquet(f"{folder}/adjustments/{run}")
    return report


def now_name() -> str:
    """A folder name that sorts by time."""
    return dt.datetime.now(dt.timezone.utc).strftime("run-%Y%m%dT%H%M%S%f")


def close_months(spark: SparkSession, base: str) -> DataFrame:
    return close_figures(table(spark, base, "shop_orders"), new_run_dir(spark, "month_close"))


CLOSE_MONTHS_SQL = """
WITH o AS (SELECT *, CAST(date_trunc('month', order_ts) AS DATE) AS order_month,
                  loaded_at < date_trunc('month', order_ts) + INTERVAL 1 MONTH + INTERVAL 3 DAY AS in_time FROM shop_orders)
SELECT order_month, store_id, count(*) FILTER (WHERE in_time) AS n_closed, coalesce(sum(total_amount) FILTER (WHERE in_time), 0) AS closed_amount,
       count(*) FILTER (WHERE NOT in_time) AS n_late, coalesce(sum(total_amount) FILTER (WHERE NOT in_time), 0) AS late_amount
FROM o GROUP BY order_month, store_id
"""


# --- buyer movement ---------------------------------------------------------------------------------

FIRST_ORDER_DAY = dt.datetime(2000, 1, 1)


def buyer_movement(orders: DataFrame) -> DataFrame:
    """New, retained, returning and lapsed buyers of each month.

    Orders collapse to one row per account and month before any account is looked at, so an account's history is at most
    as long as the calendar. A month counts its own buyers and, one month later, those who did not come back.
    """
    active = orders.where(F.col("account_ref").isNotNull() & (F.col("order_ts") >= wall_clock(FIRST_ORDER_DAY))) \
        .select(account_key().alias("account_key"), month_start("order_ts").alias("month")).distinct()
    own = Window.partitionBy("account_key").orderBy("month")
    seen = active.select("month", F.lag("month").over(own).alias("before"), F.lead("month").over(own).alias("after"))
    came = F.when(F.col("before").isNull(), "new").when(F.col("before") == F.add_months("month", -1), "retained").otherwise("returning")
    gone = ~F.col("after").eqNullSafe(F.add_months("month", 1))
    per_month = cut_lineage(seen.select("month", F.explode(F.array(
        F.struct("month", came.alias("kind")), F.when(gone, F.struct(F.add_months("month", 1).alias("month"), F.lit("lapsed").alias("kind"))))).alias("e"))
        .where("e IS NOT NULL").groupBy("e.month", "e.kind").agg(F.count(F.lit(1)).alias("n"), F.max("e.month").alias("_m")).drop("_m"))
    span = per_month.where("kind != 'lapsed'").agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    counts = {k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(f"n_{k}") for k in ("new", "retained", "returning", "lapsed")}
    active_now = F.coalesce(F.sum(F.when(F.col("kind") != "lapsed", F.col("n"))), F.lit(0)).alias("n_active")
    return calendar.join(per_month, "month", "left").groupBy(F.col("month").alias(ORDER_MONTH)).agg(active_now, *counts.values())


def monthly_buyer_movement(spark: SparkSession, base: str) -> DataFrame:
    return buyer_movement(table(spark, base, "shop_orders"))


MONTHLY_BUYER_MOVEMENT_SQL = """
WITH a AS (SELECT DISTINCT upper(trim(account_ref)) AS k, CAST(date_trunc('month', order_ts) AS DATE) AS m FROM shop_orders
           WHERE account_ref IS NOT NULL AND order_ts >= TIMESTAMP '2000-01-01'),
c AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM a),
f AS (SELECT k, min(m) AS first FROM a GROUP BY k)
SELECT c.m AS order_month, (SELECT count(*) FROM a WHERE a.m = c.m) AS n_active, (SELECT count(*) FROM f WHERE f.first = c.m) AS n_new,
  (SELECT count(*) FROM a JOIN a p ON p.k = a.k AND p.m = a.m - INTERVAL 1 MONTH WHERE a.m = c.m) AS n_retained,
  (SELECT count(*) FROM a JOIN f USING (k) WHERE a.m = c.m AND f.first < c.m AND NOT EXISTS (SELECT 1 FROM a p WHERE p.k = a.k AND p.m = c.m - INTERVAL 1 MONTH)) AS n_returning,
  (SELECT count(*) FROM a WHERE a.m = c.m - INTERVAL 1 MONTH AND NOT EXISTS (SELECT 1 FROM a n WHERE n.k = a.k AND n.m = c.m)) AS n_lapsed
FROM c
"""


# --- mergeable buyer sketches ----------------------------------------------------------------------------

#: Base-2 logarithm of a sketch's buckets; its standard error is about 1.04 / sqrt(2^12), 1.6%.
SKETCH_SIZE = 12


def store_buyer_sketches(orders: DataFrame, path: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Store one row for each store and month: its orders and a sketch of its buyers. Later reports merge the sketches."""
    orders.groupBy(month_start("order_ts").alias(ORDER_MONTH), "store_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.hll_sketch_agg(account_key(), size).alias("buyers")).write.parquet(path)
    return orders.sparkSession.read.parquet(path)


def distinct_buyers(summary: DataFrame, *by: Column) -> DataFrame:
    """Orders and estimated distinct buyers of any group of stored rows; one buyer in several rows counts once."""
    return summary.groupBy(*by).agg(F.sum("n_orders").alias("n_orders"), F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("n_buyers_approx"))


def quarterly_buyers(orders: DataFrame, path: str) -> DataFrame:
    """Buyers of each quarter, by store and over all stores (null), from the stored monthly sketches alone."""
    summary = store_buyer_sketches(orders, path)
    quarter = F.trunc(ORDER_MONTH, "quarter").alias("quarter_start")
    everywhere = distinct_buyers(summary, quarter).select("quarter_start", F.lit(None).cast("int").alias("store_id"), "n_orders", "n_buyers_approx")
    return distinct_buyers(summary, quarter, F.col("store_id")).unionByName(everywhere)


def quarterly_buyers_from_summary(spark: SparkSession, base: str) -> DataFrame:
    return quarterly_buyers(table(spark, base, "shop_orders"), f"{new_run_dir(spark, 'buyer_sketches')}/summary")
