"""Store and region revenue reports built on counted order lines.

Every report first reduces lines to one row per order (on the ``order_id``
partitioning the lines already have), so the shuffles that follow move one
partial row per order or per group, never the lines themselves. Windows run
over already aggregated groups (stores x days, regions x months), whose size
is bounded by the calendar and the store list, not by order volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import calendar_date, month_start
from ledgerloom.functions.money import safe_ratio
from ledgerloom.plans.lines import COUNTED_LINES_SQL, counted_lines, order_net
from ledgerloom.session import bounded_broadcast, cut_lineage, table


def _inputs(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [table(spark, base, n) for n in names]


# --- daily totals ---------------------------------------------------------

def daily_store_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Line counts, quantity, net and price extremes per store and order date."""
    cl = counted_lines(lines, orders, "store_id", "order_ts")
    return (
        cl.groupBy("store_id", calendar_date("order_ts").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("qty").cast("bigint").alias("qty"),
            F.sum("line_net").alias("net"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
        )
        .select(
            "store_id", "order_date", "n_lines", "qty", "net",
            (F.col("net") / F.col("n_lines")).alias("avg_line_net"),
            "min_price", "max_price",
        )
    )


def store_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return daily_store_totals(*_inputs(spark, base, "order_lines", "shop_orders"))


STORE_DAILY_TOTALS_SQL = f"""
WITH {COUNTED_LINES_SQL}
SELECT store_id, CAST(order_ts AS DATE) AS order_date, count(*) AS n_lines,
       CAST(sum(qty) AS BIGINT) AS qty, sum(line_net) AS net, sum(line_net) / count(*) AS avg_line_net,
       min(unit_price) AS min_price, max(unit_price) AS max_price
FROM counted GROUP BY ALL
"""


# --- flagship: monthly revenue by region ------------------------------------

def region_month_revenue(lines: DataFrame, orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly net revenue per store region, running total and rank in the month.

    A store missing from ``stores`` or without a region forms the null region.
    """
    per_order = order_net(lines, orders, "store_id", "order_ts")
    regions = bounded_broadcast(stores.select("store_id", "region_name"))
    g = (
        per_order.join(regions, "store_id", "left")
        .groupBy("region_name", month_start("order_ts").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("net").alias("revenue"))
    )
    running = Window.partitionBy("region_name").orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    in_month = Window.partitionBy("order_month").orderBy(F.desc("revenue"))
    return g.select(
        "region_name", "order_month", "n_orders", "revenue",
        F.sum("revenue").over(running).alias("running_revenue"),
        F.rank().over(in_month).cast("bigint").alias("region_rank"),
    )


def monthly_revenue_by_region(spark: SparkSession, base: str) -> DataFrame:
    return region_month_revenue(*_inputs(spark, base, "order_lines", "shop_orders", "stores"))


MONTHLY_REVENUE_BY_REGION_SQL = f"""
WITH {COUNTED_LINES_SQL},
g AS (
  SELECT s.region_name, CAST(date_trunc('month', c.order_ts) AS DATE) AS order_month,
         count(DISTINCT c.order_id) AS n_orders, sum(c.line_net) AS revenue
  FROM counted c LEFT JOIN stores s USING (store_id) GROUP BY ALL
)
SELECT region_name, order_month, n_orders, revenue,
       sum(revenue) OVER (PARTITION BY region_name ORDER BY order_month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue,
       CAST(rank() OVER (PARTITION BY order_month ORDER BY revenue DESC) AS BIGINT) AS region_rank
FROM g
"""


# --- rollup -------------------------------------------------------------------

def revenue_rollup_of(lines: DataFrame, orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue by region, store and year with subtotals and a grand total.

    ``grouping_level`` counts the rolled-up columns (0 = full detail, 3 = grand
    total), so a subtotal is never confused with a null key. Each order falls
    in exactly one detail group, so counting per-order rows gives distinct
    orders at every level.
    """
    per_order = order_net(lines, orders, "store_id", "order_ts")
    dims = bounded_broadcast(stores.select("store_id", "region_name", "store_code"))
    detail = per_order.join(dims, "store_id", "left").withColumn(
        "order_year", F.year("order_ts").cast("int"))
    return (
        detail.rollup("region_name", "store_code", "order_year")
        .agg(
            (F.grouping("region_name") + F.grouping("store_code") + F.grouping("order_year"))
            .cast("int").alias("grouping_level"),
            F.sum("net").alias("revenue"),
            F.count(F.lit(1)).alias("n_orders"),
        )
        .select("grouping_level", "region_name", "store_code", "order_year", "revenue", "n_orders")
    )


def revenue_rollup(spark: SparkSession, base: str) -> DataFrame:
    return revenue_rollup_of(*_inputs(spark, base, "order_lines", "shop_orders", "stores"))


REVENUE_ROLLUP_SQL = f"""
WITH {COUNTED_LINES_SQL}
SELECT CAST(grouping(s.region_name) + grouping(s.store_code) + grouping(year(c.order_ts)) AS INT) AS grouping_level,
       s.region_name, s.store_code, CAST(year(c.order_ts) AS INT) AS order_year,
       sum(c.line_net) AS revenue, count(DISTINCT c.order_id) AS n_orders
FROM counted c LEFT JOIN stores s USING (store_id)
GROUP BY ROLLUP (s.region_name, s.store_code, year(c.order_ts))
"""


# --- scaling ------------------------------------------------------------------

def _with_scaled(df: DataFrame, metric: str) -> DataFrame:
    """Add ``<metric>_minmax`` and ``<metric>_z`` from global statistics.

    The statistics are one scalar subquery (a single aggregate row), read by
    every row of ``df`` without a join.
    """
    x = F.col(metric).cast("double")
    stats = df.agg(F.struct(
        F.min(x).alias("mn"), F.max(x).alias("mx"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"),
    )).scalar()
    return (
        df.withColumn(f"{metric}_minmax", safe_ratio(x - stats["mn"], stats["mx"] - stats["mn"]))
        .withColumn(f"{metric}_z", safe_ratio(x - stats["mean"], stats["sd"]))
    )


def scaled_store_metrics(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Store revenue and order counts, min-max scaled and z-scored across stores."""
    # One row per store, materialized once: the statistics and the scaled
    # values then read this small copy instead of recomputing the lines.
    per_store = cut_lineage(
        order_net(lines, orders, "store_id")
        .groupBy("store_id")
        .agg(F.sum("net").alias("revenue"), F.count(F.lit(1)).alias("n_orders"))
    )
    out = _with_scaled(_with_scaled(per_store, "revenue"), "n_orders")
    return out.select(
        "store_id", "revenue", "revenue_minmax", "revenue_z",
        "n_orders", "n_orders_minmax", "n_orders_z",
    )


def scale_store_metrics(spark: SparkSession, base: str) -> DataFrame:
    return scaled_store_metrics(*_inputs(spark, base, "order_lines", "shop_orders"))


SCALE_STORE_METRICS_SQL = f"""
WITH {COUNTED_LINES_SQL},
s AS (SELECT store_id, sum(line_net) AS revenue, count(DISTINCT order_id) AS n_orders
      FROM counted GROUP BY store_id)
SELECT store_id,
  revenue, (revenue - min(revenue) OVER ()) / nullif(max(revenue) OVER () - min(revenue) OVER (), 0) AS revenue_minmax,
  (revenue - avg(revenue) OVER ()) / nullif(stddev_samp(revenue) OVER (), 0) AS revenue_z,
  n_orders, (n_orders - min(n_orders) OVER ()) / nullif(max(n_orders) OVER () - min(n_orders) OVER (), 0) AS n_orders_minmax,
  (n_orders - avg(n_orders) OVER ()) / nullif(stddev_samp(n_orders) OVER (), 0) AS n_orders_z
FROM s
"""


# --- daily windows --------------------------------------------------------------

def daily_moving_average(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Daily store revenue, running total and a seven-row moving average."""
    daily = (
        counted_lines(lines, orders, "store_id", "order_ts")
        .groupBy("store_id", calendar_date("order_ts").alias("order_date"))
        .agg(F.sum("line_net").alias("revenue"))
    )
    w = Window.partitionBy("store_id").orderBy("order_date")
    return daily.select(
        "store_id", "order_date", "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_revenue"),
        F.avg("revenue").over(w.rowsBetween(-6, 0)).alias("moving_avg_7"),
    )


def store_daily_moving_avg(spark: SparkSession, base: str) -> DataFrame:
    return daily_moving_average(*_inputs(spark, base, "order_lines", "shop_orders"))


STORE_DAILY_MOVING_AVG_SQL = f"""
WITH {COUNTED_LINES_SQL},
d AS (SELECT store_id, CAST(order_ts AS DATE) AS order_date, sum(line_net) AS revenue FROM counted GROUP BY ALL)
SELECT store_id, order_date, revenue,
  sum(revenue) OVER (PARTITION BY store_id ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue,
  avg(revenue) OVER (PARTITION BY store_id ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7
FROM d
"""


# --- monthly store revenue: share and growth --------------------------------------

def store_month_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Net revenue per order month and store."""
    return (
        counted_lines(lines, orders, "store_id", "order_ts")
        .groupBy(month_start("order_ts").alias("order_month"), "store_id")
        .agg(F.sum("line_net").alias("revenue"))
    )


def revenue_share(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each store's share of its month's total net revenue."""
    m = store_month_revenue(lines, orders)
    w = Window.partitionBy("order_month")
    return m.select(
        "order_month", "store_id", "revenue",
        safe_ratio(F.col("revenue"), F.sum("revenue").over(w)).alias("share"),
    )


def store_revenue_share(spark: SparkSession, base: str) -> DataFrame:
    return revenue_share(*_inputs(spark, base, "order_lines", "shop_orders"))


STORE_REVENUE_SHARE_SQL = f"""
WITH {COUNTED_LINES_SQL},
m AS (SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month, store_id, sum(line_net) AS revenue
      FROM counted GROUP BY ALL)
SELECT order_month, store_id, revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY order_month), 0) AS share
FROM m
"""


def year_over_year(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly store revenue against the same month a year earlier."""
    m = store_month_revenue(lines, orders)
    prior = m.select(
        "store_id",
        F.add_months("order_month", 12).alias("order_month"),
        F.col("revenue").alias("prior_revenue"),
    )
    return m.join(prior, ["store_id", "order_month"], "left").select(
        "store_id", "order_month", "revenue", "prior_revenue",
        (safe_ratio(F.col("revenue"), F.col("prior_revenue")) - F.lit(1.0)).alias("yoy_growth"),
    )


def store_yoy_growth(spark: SparkSession, base: str) -> DataFrame:
    return year_over_year(*_inputs(spark, base, "order_lines", "shop_orders"))


STORE_YOY_GROWTH_SQL = f"""
WITH {COUNTED_LINES_SQL},
m AS (SELECT store_id, CAST(date_trunc('month', order_ts) AS DATE) AS order_month, sum(line_net) AS revenue
      FROM counted GROUP BY ALL)
SELECT a.store_id, a.order_month, a.revenue, b.revenue AS prior_revenue,
       a.revenue / nullif(b.revenue, 0) - 1 AS yoy_growth
FROM m a LEFT JOIN m b ON a.store_id = b.store_id AND b.order_month = a.order_month - INTERVAL 12 MONTH
"""


# --- drivers of the change between two years ----------------------------------------

def change_drivers(lines: DataFrame, orders: DataFrame, products: DataFrame, before: int = 2024, after: int = 2025) -> DataFrame:
    """Explain each category's change in revenue from one year to another by volume, price and assortment.

    A sku sold in both years changes by volume (more pieces at the old price) and by price (today's pieces at the new
    price). Any other change comes from the assortment. Lines are added up per sku before they meet the catalog, so a
    sku on very many lines is one row in that join.
    """
    year, sku = F.year("order_ts"), F.upper(F.trim("sku"))
    sold = counted_lines(lines, orders.where(year.isin(before, after)), "order_ts")
    totals = [F.coalesce(F.sum(F.when(year == y, F.col(c))), F.lit(0)).alias(f"{name}_{when}")
              for when, y in (("before", before), ("after", after)) for name, c in (("qty", "qty"), ("revenue", "line_net"))]
    per_sku = sold.groupBy(sku.alias("sku_key")).agg(*totals)
    listed = products.groupBy(sku.alias("sku_key")).agg(F.min(F.struct("product_id", "category_id"))["category_id"].alias("category_id"))

    both = (F.col("qty_before") > 0) & (F.col("qty_after") > 0)
    old_price, new_price = (F.try_divide(f"revenue_{when}", f"qty_{when}") for when in ("before", "after"))
    effects = {
        "volume_effect": F.when(both, (F.col("qty_after") - F.col("qty_before")) * old_price),
        "price_effect": F.when(both, (new_price - old_price) * F.col("qty_after")),
        "assortment_effect": F.when(~both, F.col("revenue_after") - F.col("revenue_before")),
    }
    return per_sku.join(listed, "sku_key", "left").groupBy("category_id").agg(
        F.sum("revenue_before").alias(f"revenue_{before}"), F.sum("revenue_after").alias(f"revenue_{after}"),
        *[F.sum(F.coalesce(effect, F.lit(0.0))).alias(name) for name, effect in effects.items()])


def revenue_change_drivers(spark: SparkSession, base: str) -> DataFrame:
    return change_drivers(*_inputs(spark, base, "order_lines", "shop_orders", "products"))


REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH {COUNTED_LINES_SQL},
s AS (SELECT upper(trim(sku)) AS k,
        coalesce(sum(qty) FILTER (WHERE year(order_ts) = 2024), 0) AS q1, coalesce(sum(line_net) FILTER (WHERE year(order_ts) = 2024), 0) AS r1,
        coalesce(sum(qty) FILTER (WHERE year(order_ts) = 2025), 0) AS q2, coalesce(sum(line_net) FILTER (WHERE year(order_ts) = 2025), 0) AS r2
      FROM counted WHERE year(order_ts) IN (2024, 2025) GROUP BY 1),
p AS (SELECT DISTINCT ON (upper(trim(sku))) upper(trim(sku)) AS k, category_id FROM products ORDER BY upper(trim(sku)), product_id)
SELECT category_id, sum(r1) AS revenue_2024, sum(r2) AS revenue_2025,
  sum(CASE WHEN q1 > 0 AND q2 > 0 THEN (q2 - q1) * (r1 / q1) ELSE 0 END) AS volume_effect,
  sum(CASE WHEN q1 > 0 AND q2 > 0 THEN (r2 / q2 - r1 / q1) * q2 ELSE 0 END) AS price_effect,
  sum(CASE WHEN q1 > 0 AND q2 > 0 THEN 0 ELSE r2 - r1 END) AS assortment_effect
FROM s LEFT JOIN p USING (k) GROUP BY category_id
"""


# --- parameterized period report (stored-procedure replacement) ---------------------

PERIOD_START = dt.datetime(2024, 1, 1)
PERIOD_END = dt.datetime(2024, 7, 1)

_PERIOD_REPORT = """
WITH per_order AS (
  SELECT store_id, order_id, sum(line_net) AS net
  FROM {counted}
  WHERE order_ts >= :start AND order_ts < :end
  GROUP BY store_id, order_id
), per_store AS (
  SELECT store_id, count(*) AS n_orders, sum(net) AS revenue FROM per_order GROUP BY store_id
), report AS (
  SELECT s.store_id, s.store_code,
         coalesce(p.n_orders, 0) AS n_orders, coalesce(p.revenue, 0D) AS revenue
  FROM {stores} s LEFT JOIN per_store p ON p.store_id = s.store_id
)
SELECT store_id, store_code, n_orders, revenue,
       try_divide(revenue, n_orders) AS avg_order_value,
       try_divide(revenue, (SELECT sum(revenue) FROM report)) AS share
FROM report
"""


def store_period_report(
    lines: DataFrame, orders: DataFrame, stores: DataFrame,
    start: dt.datetime, end: dt.datetime,
) -> DataFrame:
    """Per store: orders, revenue, average order value and share in ``[start, end)``.

    Every store appears, also without orders. The period filter is a bound
    parameter of the SQL text and is pushed into the order scan.
    """
    if not start < end:
        raise ValueError(f"period start {start} is not before end {end}")
    spark = orders.sparkSession
    period_orders = orders.where((F.col("order_ts") >= F.lit(start)) & (F.col("order_ts") < F.lit(end)))
    counted = counted_lines(lines, period_orders, "store_id", "order_ts")
    return spark.sql(
        _PERIOD_REPORT,
        args={"start": start, "end": end},
        counted=counted,
        stores=bounded_broadcast(stores.select("store_id", "store_code")),
    )


def period_report(spark: SparkSession, base: str) -> DataFrame:
    lines, orders, stores = _inputs(spark, base, "order_lines", "shop_orders", "stores")
    return store_period_report(lines, orders, stores, PERIOD_START, PERIOD_END)


PERIOD_REPORT_SQL = f"""
WITH {COUNTED_LINES_SQL},
p AS (SELECT store_id, count(DISTINCT order_id) AS n_orders, sum(line_net) AS revenue
      FROM counted WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-07-01' GROUP BY store_id),
r AS (SELECT s.store_id, s.store_code, coalesce(p.n_orders, 0) AS n_orders, coalesce(p.revenue, 0) AS revenue
      FROM stores s LEFT JOIN p USING (store_id))
SELECT store_id, store_code, n_orders, revenue, revenue / nullif(n_orders, 0) AS avg_order_value,
       revenue / nullif(sum(revenue) OVER (), 0) AS share
FROM r
"""


# --- revenue by customer segment ---------------------------------------------------------------------

GUEST_SEGMENT = "GUEST"
UNKNOWN_ACCOUNT_SEGMENT = "UNKNOWN"
UNSPECIFIED_SEGMENT = "UNSPECIFIED"


def segment_revenue(lines: DataFrame, orders: DataFrame, crm: DataFrame, code_map: DataFrame) -> DataFrame:
    """Monthly orders, buying accounts and net revenue per customer segment.

    An order's segment is the standardized segment of its account's latest
    CRM revision; guest orders form ``GUEST``, accounts absent from the CRM
    ``UNKNOWN``, and CRM accounts without a segment ``UNSPECIFIED``. The
    account table has one row per account and grows with the customer base,
    so it is broadcast only while it is small; otherwise guest orders and
    those of a very busy account are dealt over many tasks.
    """
    from ledgerloom.operators.cleanse import standardized
    from ledgerloom.operators.joins import join_per_key
    from ledgerloom.plans.accounts import latest_revisions

    seg = standardized(latest_revisions(crm).select("account_key", "segment"), code_map,
                       "segment", "segment", "segment_std")
    seg = seg.select("account_key", F.coalesce("segment_std", F.lit(UNSPECIFIED_SEGMENT)).alias("crm_segment"))
    per_order = order_net(lines, orders, "account_ref", "order_ts").withColumn(
        "account_key", F.upper(F.trim("account_ref")))
    segment = (
        F.when(F.col("account_ref").isNull(), GUEST_SEGMENT)
        .when(F.col("crm_segment").isNull(), UNKNOWN_ACCOUNT_SEGMENT)
        .otherwise(F.col("crm_segment"))
    )
    return (
        join_per_key(per_order, cut_lineage(seg), "account_key", "left")
        .groupBy(month_start("order_ts").alias("order_month"), segment.alias("segment"))
        .agg(F.count(F.lit(1)).alias("n_orders"), F.count_distinct("account_key").alias("n_accounts"),
             F.sum("net").alias("revenue"))
    )


def segment_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return segment_revenue(*_inputs(spark, base, "order_lines", "shop_orders", "crm_accounts", "code_map"))


SEGMENT_MONTHLY_REVENUE_SQL = f"""
WITH {COUNTED_LINES_SQL},
l AS (SELECT account_key, crm_row_id FROM (
        SELECT upper(trim(account_ref)) AS account_key, crm_row_id, row_number() OVER (
          PARTITION BY upper(trim(account_ref)) ORDER BY revision DESC, updated_at DESC NULLS LAST, crm_row_id DESC) AS rn
        FROM (SELECT DISTINCT ON (crm_row_id) * FROM crm_accounts)) WHERE rn = 1),
seg AS (SELECT l.account_key,
          coalesce(CASE WHEN trim(c.segment) = '' OR c.segment IS NULL THEN NULL
                        ELSE coalesce(m.canonical_value, trim(c.segment)) END, 'UNSPECIFIED') AS crm_segment
        FROM l JOIN (SELECT DISTINCT ON (crm_row_id) * FROM crm_accounts) c USING (crm_row_id)
        LEFT JOIN code_map m ON m.domain = 'segment' AND m.raw_value = lower(trim(c.segment))),
o AS (SELECT order_id, any_value(account_ref) AS account_ref, any_value(order_ts) AS order_ts, sum(line_net) AS net
      FROM counted GROUP BY order_id)
SELECT CAST(date_trunc('month', o.order_ts) AS DATE) AS order_month,
  CASE WHEN o.account_ref IS NULL THEN 'GUEST' WHEN seg.crm_segment IS NULL THEN 'UNKNOWN' ELSE seg.crm_segment END AS segment,
  count(*) AS n_orders, count(DISTINCT upper(trim(o.account_ref))) AS n_accounts, sum(o.net) AS revenue
FROM o LEFT JOIN seg ON seg.account_key = upper(trim(o.account_ref))
GROUP BY ALL
"""
