"""Approximate dashboard figures from mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna quantile
summaries (``percentile_approx``) are partial aggregates of fixed size: each
task builds one sketch per group and sketches merge after the shuffle, so a
store holding a third of all orders costs one sketch per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.keys import account_key
from ledgerloom.session import table

# Relative standard deviation of the distinct-count sketch (2% keeps 5 sigma inside 10%).
DISTINCT_RSD = 0.02
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_buyers(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact order counts and estimated distinct buyers per store and month."""
    return orders.groupBy("store_id", month_start("order_ts").alias("order_month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.approx_count_distinct(account_key(), rsd).alias("n_buyers_approx"),
    )


def approx_distinct_buyers(spark: SparkSession, base: str) -> DataFrame:
    return approx_buyers(table(spark, base, "shop_orders"))


def approx_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order totals per store.

    Each estimate is an order total that occurs in the data.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.where(F.col("total_amount").isNotNull())
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("store_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def approx_order_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx_quantiles(table(spark, base, "shop_orders"))
