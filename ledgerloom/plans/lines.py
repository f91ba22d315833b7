"""Counted order lines: the shared base of every revenue report.

A line counts when it is not void and has a unit price; repeated postings of
the same line count once, and only lines whose order exists take part.

Repeated postings are removed by ``distinct``, whose partial aggregation runs
on every task before the shuffle: however many copies of one line exist, each
task sends one. The de-duplicated lines are then shuffled on ``order_id`` for
the join, and the per-order aggregation reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import line_net

LINE_COLUMNS = (
    "order_id", "line_no", "sku", "item_desc", "qty",
    "unit_price", "discount_pct", "tax_rate", "line_status",
)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Distinct order lines; copies collapse on each task before any shuffle."""
    return lines.select(*LINE_COLUMNS).distinct()


def counted_lines(lines: DataFrame, orders: DataFrame, *order_cols: str) -> DataFrame:
    """Distinct, non-void, priced lines joined to their order, with ``line_net``.

    ``order_cols`` are the order columns to carry along (``order_id`` is always
    kept).
    """
    kept = lines.where((F.col("line_status") != "void") & F.col("unit_price").isNotNull())
    o = orders.select("order_id", *order_cols)
    return distinct_lines(kept).join(o, "order_id").withColumn("line_net", line_net())


def order_net(lines: DataFrame, orders: DataFrame, *order_cols: str) -> DataFrame:
    """One row per order with counted lines: its columns, ``n_lines`` and ``net``.

    The grouping keys include ``order_id``, so the aggregation runs on the
    existing ``order_id`` partitioning without another shuffle. Reports that
    count distinct orders then count these rows instead of hashing order ids.
    """
    return (
        counted_lines(lines, orders, *order_cols)
        .groupBy("order_id", *order_cols)
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("line_net").alias("net"))
    )


# The same counted lines for DuckDB, used by reference queries as a CTE.
COUNTED_LINES_SQL = """
counted AS (
  SELECT l.*, o.store_id, o.order_ts, o.account_ref,
         l.qty * l.unit_price * (1 - coalesce(l.discount_pct, 0)) AS line_net
  FROM (SELECT DISTINCT * FROM order_lines
        WHERE line_status <> 'void' AND unit_price IS NOT NULL) l
  JOIN shop_orders o USING (order_id)
)"""
