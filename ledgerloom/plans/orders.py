"""Order-level reports over the order snapshot.

Grouped figures use one aggregation with map-side partial results, so a hot
key (the house account, the web store) costs one partial row per task, not
one task. Figures that need a row's neighbours use windows partitioned by the
account; global rankings use :mod:`ledgerloom.operators.ranking` instead of a
window without partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import calendar_date, micros_between, month_start, months_between_starts
from ledgerloom.functions.keys import account_key, coupon_key
from ledgerloom.operators.joins import join_per_key
from ledgerloom.operators.ranking import (
    interpolated_quantiles,
    ntile_of_position,
    rank_statistics,
    with_global_position,
)
from ledgerloom.operators.sequence import keyed_positions, keyed_running_sums, with_neighbours
from ledgerloom.plans.lines import distinct_lines
from ledgerloom.session import bounded_broadcast, cut_lineage, table


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "shop_orders")


def _keyed(orders: DataFrame) -> DataFrame:
    """Orders of known accounts with their normalized ``account_key``."""
    return orders.where(F.col("account_ref").isNotNull()).withColumn("account_key", account_key())


# --- monthly buyers ------------------------------------------------------------

def distinct_buyers_by_month(orders: DataFrame) -> DataFrame:
    """Orders, exact distinct buyers and stores, and guest orders per month."""
    return orders.groupBy(month_start("order_ts").alias("order_month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct(account_key()).alias("n_buyers"),
        F.count_distinct("store_id").alias("n_stores"),
        F.count_if(F.col("account_ref").isNull()).alias("n_guest"),
    )


def monthly_distinct_buyers(spark: SparkSession, base: str) -> DataFrame:
    return distinct_buyers_by_month(_orders(spark, base))


MONTHLY_DISTINCT_BUYERS_SQL = """
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month, count(*) AS n_orders,
       count(DISTINCT upper(trim(account_ref))) AS n_buyers, count(DISTINCT store_id) AS n_stores,
       count(*) FILTER (WHERE account_ref IS NULL) AS n_guest
FROM shop_orders GROUP BY 1
"""


# --- repeat buyers ----------------------------------------------------------------

def repeat_buyer_accounts(orders: DataFrame) -> DataFrame:
    """Accounts with at least three orders, fewer than half of them cancelled."""
    per = _keyed(orders).groupBy("account_key").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("status") == "cancelled").alias("n_cancelled"),
        F.count_if(F.col("status") == "returned").alias("n_returned"),
        F.count_if(F.col("channel") == "web").alias("_web"),
    )
    return per.where((F.col("n_orders") >= 3) & (2 * F.col("n_cancelled") < F.col("n_orders"))).select(
        "account_key", "n_orders", "n_cancelled", "n_returned",
        (F.col("_web") / F.col("n_orders")).alias("web_share"),
    )


def repeat_buyers(spark: SparkSession, base: str) -> DataFrame:
    return repeat_buyer_accounts(_orders(spark, base))


REPEAT_BUYERS_SQL = """
SELECT upper(trim(account_ref)) AS account_key, count(*) AS n_orders,
       count(*) FILTER (WHERE status = 'cancelled') AS n_cancelled,
       count(*) FILTER (WHERE status = 'returned') AS n_returned,
       (count(*) FILTER (WHERE channel = 'web')) / count(*) AS web_share
FROM shop_orders WHERE account_ref IS NOT NULL GROUP BY 1
HAVING count(*) >= 3 AND 2 * count(*) FILTER (WHERE status = 'cancelled') < count(*)
"""


# --- exact percentiles ------------------------------------------------------------

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def store_value_percentiles(orders: DataFrame) -> DataFrame:
    """Exact interpolated quartiles and 90th percentile of order totals per store."""
    q = interpolated_quantiles(orders, "store_id", "total_amount", "order_id", QUARTILES)
    return q.select("store_id", "n", *QUARTILES)


def order_value_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return store_value_percentiles(_orders(spark, base))


ORDER_VALUE_PERCENTILES_SQL = """
SELECT store_id, count(total_amount) AS n,
  quantile_cont(total_amount, 0.25) AS p25, quantile_cont(total_amount, 0.5) AS p50,
  quantile_cont(total_amount, 0.75) AS p75, quantile_cont(total_amount, 0.9) AS p90
FROM shop_orders WHERE total_amount IS NOT NULL GROUP BY store_id
"""


# --- sku list per order --------------------------------------------------------------

def sku_lists(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Skus of each known order in line order, joined with ','."""
    known = distinct_lines(lines).join(orders.select("order_id"), "order_id", "left_semi")
    return known.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "sku"))), lambda x: x["sku"]),
            ",",
        ).alias("skus"),
    )


def order_sku_list(spark: SparkSession, base: str) -> DataFrame:
    return sku_lists(table(spark, base, "order_lines"), _orders(spark, base))


ORDER_SKU_LIST_SQL = """
SELECT order_id, count(*) AS n_lines, string_agg(sku, ',' ORDER BY line_no, sku) AS skus
FROM (SELECT DISTINCT * FROM order_lines) l
WHERE order_id IN (SELECT order_id FROM shop_orders) GROUP BY order_id
"""


# --- channel cross-tab -------------------------------------------------------------------

CHANNELS = ("web", "phone", "store", "marketplace")


def channel_pivot(orders: DataFrame) -> DataFrame:
    """Order counts per month, one column per channel; empty cells are 0."""
    bucket = F.when(F.col("channel").isin(*CHANNELS), F.col("channel")).otherwise("unknown")
    labels = [*CHANNELS, "unknown"]
    wide = (
        orders.select(month_start("order_ts").alias("order_month"), bucket.alias("channel"))
        .groupBy("order_month").pivot("channel", labels).count()
    )
    return wide.select(
        "order_month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(f"n_{c}") for c in labels]
    )


def channel_month_pivot(spark: SparkSession, base: str) -> DataFrame:
    return channel_pivot(_orders(spark, base))


CHANNEL_MONTH_PIVOT_SQL = """
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month,
  count(*) FILTER (WHERE channel = 'web') AS n_web, count(*) FILTER (WHERE channel = 'phone') AS n_phone,
  count(*) FILTER (WHERE channel = 'store') AS n_store,
  count(*) FILTER (WHERE channel = 'marketplace') AS n_marketplace,
  count(*) FILTER (WHERE channel IS NULL OR channel NOT IN ('web', 'phone', 'store', 'marketplace')) AS n_unknown
FROM shop_orders GROUP BY 1
"""


def channel_unpivot(pivot: DataFrame) -> DataFrame:
    """The channel cross-tab back as (month, channel, count) rows, zeros kept."""
    labels = [*CHANNELS, "unknown"]
    renamed = pivot.select("order_month", *[F.col(f"n_{c}").alias(c) for c in labels])
    return renamed.unpivot("order_month", labels, "channel", "n_orders")


def channel_month_unpivot(spark: SparkSession, base: str) -> DataFrame:
    return channel_unpivot(channel_pivot(_orders(spark, base)))


CHANNEL_MONTH_UNPIVOT_SQL = f"""
UNPIVOT ({CHANNEL_MONTH_PIVOT_SQL.replace('n_web', 'web').replace('n_phone', 'phone')
          .replace('n_store', 'store').replace('n_marketplace', 'marketplace').replace('n_unknown', 'unknown')})
ON web, phone, store, marketplace, unknown INTO NAME channel VALUE n_orders
"""


# --- coupons -------------------------------------------------------------------------------

def coupon_summary(orders: DataFrame) -> DataFrame:
    """Use of each coupon after folding case and outer spaces of its code."""
    return (
        orders.withColumn("coupon_key", coupon_key())
        .where(F.col("coupon_key").isNotNull())
        .groupBy("coupon_key")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_distinct(account_key()).alias("n_buyers"),
            F.sum("total_amount").alias("total_amount"),
            F.count_distinct("coupon_code").alias("n_spellings"),
        )
    )


def coupon_usage(spark: SparkSession, base: str) -> DataFrame:
    return coupon_summary(_orders(spark, base))


COUPON_USAGE_SQL = """
SELECT upper(trim(coupon_code)) AS coupon_key, count(*) AS n_orders,
       count(DISTINCT upper(trim(account_ref))) AS n_buyers, sum(total_amount) AS total_amount,
       count(DISTINCT coupon_code) AS n_spellings
FROM shop_orders WHERE trim(coupon_code) <> '' GROUP BY 1
"""


# --- value bands (range join) -----------------------------------------------------------------

VALUE_BANDS = (("small", 0.0, 50.0), ("medium", 50.0, 200.0), ("large", 200.0, 1000.0))


def value_bands(orders: DataFrame, bands=VALUE_BANDS) -> DataFrame:
    """Each order's half-open value band ``lo <= total < hi``; null outside all bands.

    The band list is a parameter of a few rows, so it is broadcast and the
    range condition is evaluated next to each order without a shuffle.
    """
    spark = orders.sparkSession
    b = spark.createDataFrame(list(bands), "band string, lo double, hi double")
    cond = (F.col("total_amount") >= F.col("lo")) & (F.col("total_amount") < F.col("hi"))
    return orders.select("order_id", "total_amount").join(F.broadcast(b), cond, "left").select(
        "order_id", "total_amount", "band")


def order_value_bands(spark: SparkSession, base: str) -> DataFrame:
    return value_bands(_orders(spark, base))


ORDER_VALUE_BANDS_SQL = """
SELECT order_id, total_amount, band FROM shop_orders LEFT JOIN
  (VALUES ('small', 0, 50), ('medium', 50, 200), ('large', 200, 1000)) b(band, lo, hi)
  ON total_amount >= lo AND total_amount < hi
"""


# --- orders needing attention ------------------------------------------------------------------

STALL_CUTOFF = dt.datetime(2025, 12, 1)
MAX_PLAUSIBLE_TOTAL = 5000.0


def attention_list(orders: DataFrame) -> DataFrame:
    """Orders that are stalled, shipped without ship time, or have an odd total."""
    reason = (
        F.when(F.col("status").isin("placed", "paid") & (F.col("order_ts") < F.lit(STALL_CUTOFF)), "stalled")
        .when(F.col("status").isin("shipped", "delivered") & F.col("ship_ts").isNull(), "unshipped")
        .when(F.col("total_amount").isNull(), "no_total")
        .when((F.col("total_amount") < 0) | (F.col("total_amount") > MAX_PLAUSIBLE_TOTAL), "odd_total")
    )
    return (
        orders.select("order_id", "status", "total_amount", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def orders_needing_attention(spark: SparkSession, base: str) -> DataFrame:
    return attention_list(_orders(spark, base))


ORDERS_NEEDING_ATTENTION_SQL = """
SELECT * FROM (
  SELECT order_id, status, total_amount,
    CASE WHEN status IN ('placed', 'paid') AND order_ts < TIMESTAMP '2025-12-01' THEN 'stalled'
         WHEN status IN ('shipped', 'delivered') AND ship_ts IS NULL THEN 'unshipped'
         WHEN total_amount IS NULL THEN 'no_total'
         WHEN total_amount < 0 OR total_amount > 5000 THEN 'odd_total' END AS reason
  FROM shop_orders) WHERE reason IS NOT NULL
"""


# --- orders above the account average (correlated subquery) ---------------------------------------

def above_account_average(orders: DataFrame) -> DataFrame:
    """Orders whose total exceeds their account's average order total.

    The correlated ``avg`` is computed once per account with a partial
    aggregation and joined back; the orders of a very large account are dealt
    over many tasks.
    """
    o = _keyed(orders).where(F.col("total_amount").isNotNull())
    avg = o.groupBy("account_key").agg(F.avg("total_amount").alias("account_avg"))
    return (
        join_per_key(o.select("order_id", "account_key", "total_amount"), cut_lineage(avg), "account_key")
        .where(F.col("total_amount") > F.col("account_avg"))
        .select("order_id", "account_key", "total_amount", "account_avg")
    )


def orders_above_account_average(spark: SparkSession, base: str) -> DataFrame:
    return above_account_average(_orders(spark, base))


ORDERS_ABOVE_ACCOUNT_AVERAGE_SQL = """
WITH o AS (SELECT order_id, upper(trim(account_ref)) AS account_key, total_amount FROM shop_orders
           WHERE account_ref IS NOT NULL AND total_amount IS NOT NULL)
SELECT order_id, account_key, total_amount,
       (SELECT avg(total_amount) FROM o o2 WHERE o2.account_key = o.account_key) AS account_avg
FROM o WHERE total_amount > (SELECT avg(total_amount) FROM o o2 WHERE o2.account_key = o.account_key)
"""


# --- buyer sets of two years ---------------------------------------------------------------

def buyer_sets(orders: DataFrame, year_a: int = 2024, year_b: int = 2025) -> DataFrame:
    """Accounts that ordered in both years, or only in one of them.

    This is ``A INTERSECT B``, ``A EXCEPT B`` and ``B EXCEPT A`` in a single
    aggregation: one shuffle of the keys instead of three set operations.
    """
    y = F.year("order_ts")
    k = (
        _keyed(orders).where(y.isin(year_a, year_b))
        .groupBy("account_key")
        .agg(F.max((y == year_a).cast("int")).alias("_a"), F.max((y == year_b).cast("int")).alias("_b"))
    )
    membership = (
        F.when((F.col("_a") == 1) & (F.col("_b") == 1), "both")
        .when(F.col("_a") == 1, f"only_{year_a}")
        .otherwise(f"only_{year_b}")
    )
    return k.select("account_key", membership.alias("membership"))


def buyer_set_comparison(spark: SparkSession, base: str) -> DataFrame:
    return buyer_sets(_orders(spark, base))


BUYER_SET_COMPARISON_SQL = """
WITH a AS (SELECT DISTINCT upper(trim(account_ref)) k FROM shop_orders WHERE account_ref IS NOT NULL AND year(order_ts) = 2024),
     b AS (SELECT DISTINCT upper(trim(account_ref)) k FROM shop_orders WHERE account_ref IS NOT NULL AND year(order_ts) = 2025)
SELECT k AS account_key, 'both' AS membership FROM (SELECT k FROM a INTERSECT SELECT k FROM b)
UNION ALL SELECT k, 'only_2024' FROM (SELECT k FROM a EXCEPT SELECT k FROM b)
UNION ALL SELECT k, 'only_2025' FROM (SELECT k FROM b EXCEPT SELECT k FROM a)
"""


# --- spend deciles and RFM (distributed ranking) -------------------------------------------------

def spend_deciles(orders: DataFrame) -> DataFrame:
    """Decile, percent rank and cumulative distribution of account spend."""
    spend = (
        _keyed(orders).groupBy("account_key")
        .agg(F.sum("total_amount").alias("spend"))
        .where(F.col("spend").isNotNull())
    )
    pos = with_global_position(spend, [F.col("spend"), F.col("account_key")])
    n = pos.agg(F.count(F.lit(1))).scalar()
    return rank_statistics(pos, "spend").select(
        "account_key", "spend",
        ntile_of_position(F.col("pos"), n, 10).alias("decile"),
        F.when(n == 1, 0.0).otherwise((F.col("_rank") - 1) / (n - 1)).alias("pct_rank"),
        (F.col("_le") / n).alias("cume"),
    )


def account_spend_deciles(spark: SparkSession, base: str) -> DataFrame:
    return spend_deciles(_orders(spark, base))


ACCOUNT_SPEND_DECILES_SQL = """
WITH s AS (SELECT upper(trim(account_ref)) AS account_key, sum(total_amount) AS spend FROM shop_orders
           WHERE account_ref IS NOT NULL GROUP BY 1 HAVING sum(total_amount) IS NOT NULL)
SELECT account_key, spend, CAST(ntile(10) OVER (ORDER BY spend, account_key) AS INT) AS decile,
       percent_rank() OVER (ORDER BY spend) AS pct_rank, cume_dist() OVER (ORDER BY spend) AS cume
FROM s
"""

RFM_AS_OF = dt.date(2026, 1, 1)


def rfm(orders: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 = best) per account."""
    per = cut_lineage(
        _keyed(orders).where(F.col("total_amount").isNotNull())
        .groupBy("account_key")
        .agg(
            F.datediff(F.lit(as_of), F.max(calendar_date("order_ts"))).cast("int").alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("total_amount").alias("monetary"),
        )
    )
    n = per.agg(F.count(F.lit(1))).scalar()
    scored = per
    for score, order in (
        ("r_score", [F.desc("recency_days"), F.asc("account_key")]),
        ("f_score", [F.asc("frequency"), F.asc("account_key")]),
        ("m_score", [F.asc("monetary"), F.asc("account_key")]),
    ):
        positioned = with_global_position(per.select("account_key", "recency_days", "frequency", "monetary"),
                                          order)
        scores = positioned.select("account_key", ntile_of_position(F.col("pos"), n, 5).alias(score))
        scored = scored.join(scores, "account_key")
    return scored.select("account_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    return rfm(_orders(spark, base))


RFM_SCORES_SQL = """
WITH p AS (SELECT upper(trim(account_ref)) AS account_key,
             CAST(DATE '2026-01-01' - max(CAST(order_ts AS DATE)) AS INT) AS recency_days,
             count(*) AS frequency, sum(total_amount) AS monetary
           FROM shop_orders WHERE account_ref IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1)
SELECT account_key, recency_days, frequency, monetary,
  CAST(ntile(5) OVER (ORDER BY recency_days DESC, account_key) AS INT) AS r_score,
  CAST(ntile(5) OVER (ORDER BY frequency, account_key) AS INT) AS f_score,
  CAST(ntile(5) OVER (ORDER BY monetary, account_key) AS INT) AS m_score
FROM p
"""


# --- neighbours in an account's order history ---------------------------------------------------

def order_neighbours(orders: DataFrame) -> DataFrame:
    """Previous and next order of the same account and days since the previous one.

    Neighbours come from positions in (account, time, id) order, so an
    account with a large share of all orders is spread over many tasks.
    """
    o = _keyed(orders).select("order_id", "account_key", "order_ts")
    positioned = keyed_positions(o, "account_key", [F.col("order_ts"), F.col("order_id")])
    n = with_neighbours(positioned, "account_key", ["order_id", "order_ts"])
    return n.select(
        "order_id", "account_key", "prev_order_id", "next_order_id",
        F.datediff(calendar_date("order_ts"), calendar_date("prev_order_ts")).cast("int").alias("days_since_prev"),
    )


def order_gaps(spark: SparkSession, base: str) -> DataFrame:
    return order_neighbours(_orders(spark, base))


ORDER_GAPS_SQL = """
WITH o AS (SELECT order_id, upper(trim(account_ref)) AS account_key, order_ts FROM shop_orders WHERE account_ref IS NOT NULL)
SELECT order_id, account_key,
  lag(order_id) OVER w AS prev_order_id, lead(order_id) OVER w AS next_order_id,
  CAST(CAST(order_ts AS DATE) - CAST(lag(order_ts) OVER w AS DATE) AS INT) AS days_since_prev
FROM o WINDOW w AS (PARTITION BY account_key ORDER BY order_ts, order_id)
"""


def first_last_orders(orders: DataFrame) -> DataFrame:
    """First, second and last order per account, first store and latest status.

    Each task first keeps the two earliest orders of an account and its latest one, so a very busy account sends a few
    rows to the task that combines them, and nothing is sorted over all accounts.
    """
    o = _keyed(orders).select("order_id", "account_key", "order_ts", "store_id", "status")
    nth = F.row_number().over(Window.partitionBy("account_key").orderBy("order_ts", "order_id"))
    first, second = F.col("_nth") == 1, F.col("_nth") == 2
    earliest = o.withColumn("_nth", nth).where("_nth <= 2").groupBy("account_key").agg(
        F.max(F.when(first, F.col("order_id"))).alias("first_order_id"),
        F.max(F.when(second, F.col("order_id"))).alias("second_order_id"),
        F.max(F.when(first, F.col("store_id"))).alias("first_store_id"))
    latest = o.groupBy("account_key").agg(F.max(F.struct("order_ts", "order_id", "status")).alias("_last"), F.count("*").alias("n_orders"))
    return earliest.join(latest, "account_key").select(
        "account_key", "first_order_id", "second_order_id", F.col("_last.order_id").alias("last_order_id"),
        "first_store_id", F.col("_last.status").alias("last_status"), "n_orders")


def account_first_last_order(spark: SparkSession, base: str) -> DataFrame:
    return first_last_orders(_orders(spark, base))


ACCOUNT_FIRST_LAST_ORDER_SQL = """
WITH o AS (SELECT *, upper(trim(account_ref)) AS account_key,
             row_number() OVER (PARTITION BY upper(trim(account_ref)) ORDER BY order_ts, order_id) AS rn,
             row_number() OVER (PARTITION BY upper(trim(account_ref)) ORDER BY order_ts DESC, order_id DESC) AS rd
           FROM shop_orders WHERE account_ref IS NOT NULL)
SELECT account_key,
  max(order_id) FILTER (WHERE rn = 1) AS first_order_id, max(order_id) FILTER (WHERE rn = 2) AS second_order_id,
  max(order_id) FILTER (WHERE rd = 1) AS last_order_id, max(store_id) FILTER (WHERE rn = 1) AS first_store_id,
  max(status) FILTER (WHERE rd = 1) AS last_status, count(*) AS n_orders
FROM o GROUP BY account_key
"""


TRAILING_DAYS = 30


def trailing_spend(orders: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Each order's account spend over the ``days`` up to and including its time.

    Every order adds two probe rows to its account's sequence: one at the
    window start (sorting before orders at that time) and one at the order
    time (sorting after orders at that time, so simultaneous orders count).
    Running sums of the orders within the account, read at the two probes,
    give the window's sum and count by subtraction. Amounts are added as
    decimals with eight places, so a large earlier order leaves no rounding
    error; NaN and infinite amounts are counted apart and only affect windows
    that hold them. The sequence is split by
    range, so no account is gathered in one task.
    """
    o = _keyed(orders).where(F.col("total_amount").isNotNull()).select(
        "order_id", "account_key", "order_ts", "total_amount")

    def rows(t: F.Column, kind: int, amount: F.Column, count: int) -> DataFrame:
        return o.select(
            "order_id", "account_key", F.col("order_ts").alias("_order_ts"), t.alias("_t"),
            F.lit(kind).alias("_kind"), amount.alias("_amt"), F.lit(count).alias("_cnt"))

    start = F.col("order_ts") - F.expr(f"INTERVAL {days} DAYS")
    seq = (
        rows(start, 0, F.lit(0.0), 0)
        .unionByName(rows(F.col("order_ts"), 1, F.col("total_amount"), 1))
        .unionByName(rows(F.col("order_ts"), 2, F.lit(0.0), 0))
    )
    positioned = keyed_positions(seq, "account_key", [F.col("_t"), F.col("_kind"), F.col("order_id")])
    odd = {"_nan": F.isnan("_amt"), "_up": F.col("_amt") == float("inf"), "_down": F.col("_amt") == float("-inf")}
    finite = F.when(odd["_nan"] | odd["_up"] | odd["_down"], 0).otherwise(F.col("_amt")).cast("decimal(28,8)")
    sums = keyed_running_sums(positioned, "account_key", {
        "_rs": finite, "_rc": F.col("_cnt"), **{name: test.cast("int") for name, test in odd.items()}})
    at_end, at_start = F.col("_kind") == 2, F.col("_kind") == 0

    def within(running: str) -> F.Column:
        return F.sum(F.when(at_end, F.col(running))) - F.sum(F.when(at_start, F.col(running)))

    nan = (within("_nan") > 0) | ((within("_up") > 0) & (within("_down") > 0))
    total = (F.when(nan, float("nan")).when(within("_up") > 0, float("inf")).when(within("_down") > 0, float("-inf"))
             .otherwise(within("_rs").cast("double")))
    return (
        sums.where(F.col("_kind") != 1)
        .groupBy("order_id", "account_key", "_order_ts")
        .agg(
            total.alias("trailing_30d"), within("_rc").cast("bigint").alias("n_in_window"),
        )
        .select("order_id", "account_key", F.col("_order_ts").alias("order_ts"), "trailing_30d", "n_in_window")
    )


def account_trailing_30d_spend(spark: SparkSession, base: str) -> DataFrame:
    return trailing_spend(_orders(spark, base))


ACCOUNT_TRAILING_30D_SPEND_SQL = """
WITH o AS (SELECT order_id, upper(trim(account_ref)) AS account_key, order_ts, total_amount FROM shop_orders
           WHERE account_ref IS NOT NULL AND total_amount IS NOT NULL)
SELECT a.order_id, a.account_key, a.order_ts, sum(b.total_amount) AS trailing_30d, count(*) AS n_in_window
FROM o a JOIN o b ON a.account_key = b.account_key
  AND b.order_ts BETWEEN a.order_ts - INTERVAL 30 DAY AND a.order_ts
GROUP BY a.order_id, a.account_key, a.order_ts
"""


# --- paging and top-k ----------------------------------------------------------------------

def report_page(orders: DataFrame, page: int = 3, page_size: int = 50) -> DataFrame:
    """One page of orders by total descending (nulls last), then order id.

    Spark plans ``sort + offset + limit`` as a per-task top-k, so only
    ``page * page_size`` rows per task reach the final merge.
    """
    skip = (page - 1) * page_size
    order = [F.col("total_amount").desc_nulls_last(), F.col("order_id").asc()]
    top = orders.select("order_id", "total_amount", "order_ts").orderBy(*order).offset(skip).limit(page_size)
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("bigint").alias("row_pos"),
        "order_id", "total_amount", "order_ts",
    ).orderBy("row_pos")


def orders_report_page(spark: SparkSession, base: str) -> DataFrame:
    return report_page(_orders(spark, base))


ORDERS_REPORT_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_amount DESC NULLS LAST, order_id) AS row_pos, order_id, total_amount, order_ts
  FROM shop_orders) WHERE row_pos BETWEEN 101 AND 150 ORDER BY row_pos
"""


def top_orders(orders: DataFrame, k: int = 3) -> DataFrame:
    """The k largest orders per store, ties at the cut kept (``rank <= k``).

    A rank filter lets Spark insert a per-task group limit before the
    shuffle, so even the busiest store sends only its local top rows.
    """
    w = Window.partitionBy("store_id").orderBy(F.desc("total_amount"))
    return (
        orders.where(F.col("total_amount").isNotNull())
        .select("store_id", "order_id", "total_amount", F.rank().over(w).cast("bigint").alias("rnk"))
        .where(F.col("rnk") <= k)
    )


def top_orders_per_store(spark: SparkSession, base: str) -> DataFrame:
    return top_orders(_orders(spark, base))


TOP_ORDERS_PER_STORE_SQL = """
SELECT * FROM (SELECT store_id, order_id, total_amount,
  rank() OVER (PARTITION BY store_id ORDER BY total_amount DESC) AS rnk
  FROM shop_orders WHERE total_amount IS NOT NULL) WHERE rnk <= 3
"""


# --- calendar --------------------------------------------------------------------------------

def calendar_of_orders(orders: DataFrame) -> DataFrame:
    """Reporting periods and shipping delay of every order."""
    d = calendar_date("order_ts")
    return orders.select(
        "order_id",
        d.alias("order_date"),
        month_start("order_ts").alias("order_month"),
        F.quarter(d).cast("int").alias("order_quarter"),
        ((F.dayofweek(d) + 5) % 7 + 1).cast("int").alias("iso_weekday"),
        F.last_day(d).alias("month_end"),
        F.add_months(d, 1).alias("plus_one_month"),
        F.datediff(calendar_date("ship_ts"), d).cast("int").alias("days_to_ship"),
    )


def order_calendar(spark: SparkSession, base: str) -> DataFrame:
    return calendar_of_orders(_orders(spark, base))


ORDER_CALENDAR_SQL = """
SELECT order_id, CAST(order_ts AS DATE) AS order_date, CAST(date_trunc('month', order_ts) AS DATE) AS order_month,
  CAST(quarter(order_ts) AS INT) AS order_quarter, CAST(isodow(order_ts) AS INT) AS iso_weekday,
  last_day(CAST(order_ts AS DATE)) AS month_end, CAST(CAST(order_ts AS DATE) + INTERVAL 1 MONTH AS DATE) AS plus_one_month,
  CAST(CAST(ship_ts AS DATE) - CAST(order_ts AS DATE) AS INT) AS days_to_ship
FROM shop_orders
"""


# --- cohort retention ------------------------------------------------------------------------

MIN_PLAUSIBLE_TS = dt.datetime(2000, 1, 1)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Monthly retention of accounts grouped by the month of their first order."""
    active = (
        _keyed(orders).where(F.col("order_ts") >= F.lit(MIN_PLAUSIBLE_TS))
        .select("account_key", month_start("order_ts").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("account_key").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    by_month = (
        active.join(cohorts, "account_key")
        .groupBy("cohort_month", months_between_starts("month", "cohort_month").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    return by_month.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"),
    )


def first_order_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return cohort_retention(_orders(spark, base))


FIRST_ORDER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT upper(trim(account_ref)) AS k, CAST(date_trunc('month', order_ts) AS DATE) AS m
           FROM shop_orders WHERE account_ref IS NOT NULL AND order_ts >= TIMESTAMP '2000-01-01'),
c AS (SELECT k, min(m) AS cohort_month FROM a GROUP BY k),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.m) AS INT) AS months_since, count(*) AS n_active
      FROM a JOIN c USING (k) GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, n_active, n_active / cohort_size AS retention
FROM g JOIN s USING (cohort_month)
"""


# --- warehouse arrivals --------------------------------------------------------------------------

LATE_AFTER_HOURS = 24


def arrivals_report(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Daily arrivals of orders and changes, with late rows and the largest delay."""

    def side(df: DataFrame, source: str, event: str, arrival: str) -> DataFrame:
        micros = micros_between(event, arrival)
        return df.select(
            F.lit(source).alias("source"), calendar_date(arrival).alias("arrival_date"),
            (micros / F.lit(3_600_000_000.0)).alias("delay_h"),
        )

    rows = side(orders, "orders", "order_ts", "loaded_at").unionByName(
        side(changes.distinct(), "changes", "changed_at", "ingested_at"))
    return rows.groupBy("source", "arrival_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("delay_h") > LATE_AFTER_HOURS).alias("n_late"),
        F.max("delay_h").alias("max_delay_hours"),
    )


def late_arrivals_report(spark: SparkSession, base: str) -> DataFrame:
    return arrivals_report(_orders(spark, base), table(spark, base, "order_changes"))


LATE_ARRIVALS_REPORT_SQL = """
WITH r AS (
  SELECT 'orders' AS source, CAST(loaded_at AS DATE) AS arrival_date,
         epoch_us(loaded_at - order_ts) / 3600000000.0 AS d FROM shop_orders
  UNION ALL
  SELECT 'changes', CAST(ingested_at AS DATE), epoch_us(ingested_at - changed_at) / 3600000000.0
  FROM (SELECT DISTINCT * FROM order_changes))
SELECT source, arrival_date, count(*) AS n_rows, count(*) FILTER (WHERE d > 24) AS n_late, max(d) AS max_delay_hours
FROM r GROUP BY ALL
"""


# --- orders at stores outside their open period ---------------------------------------------------

def closed_store_orders(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders dated before their store opened or after it closed.

    The closing day itself still counts as open. Orders of stores missing
    from the store list are left to the ``store_known`` quality rule.
    """
    st = bounded_broadcast(stores.select("store_id", "store_code", "opened_on", "closed_on"))
    d = calendar_date("order_ts")
    issue = (
        F.when(d < F.col("opened_on"), "before_opening")
        .when(F.col("closed_on").isNotNull() & (d > F.col("closed_on")), "after_closing")
    )
    return (
        orders.select("order_id", "store_id", "order_ts").join(st, "store_id")
        .select("order_id", "store_id", "store_code", d.alias("order_date"), "opened_on", "closed_on",
                issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def orders_at_closed_stores(spark: SparkSession, base: str) -> DataFrame:
    return closed_store_orders(_orders(spark, base), table(spark, base, "stores"))


ORDERS_AT_CLOSED_STORES_SQL = """
SELECT * FROM (
  SELECT o.order_id, o.store_id, s.store_code, CAST(o.order_ts AS DATE) AS order_date, s.opened_on, s.closed_on,
    CASE WHEN CAST(o.order_ts AS DATE) < s.opened_on THEN 'before_opening'
         WHEN s.closed_on IS NOT NULL AND CAST(o.order_ts AS DATE) > s.closed_on THEN 'after_closing' END AS issue
  FROM shop_orders o JOIN stores s USING (store_id)) WHERE issue IS NOT NULL
"""
