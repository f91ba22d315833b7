"""Jobs over the order change feed: upsert, as-of state, transitions, reconcile, checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_per_key
from ledgerloom.operators.quality import rule_counts
from ledgerloom.operators.sequence import keyed_positions, with_neighbours
from ledgerloom.operators.upsert import apply_changes, reconcile, state_as_of
from ledgerloom.plans.lines import LINE_COLUMNS
from ledgerloom.session import bounded_broadcast, new_run_dir, table

def write_new_snapshot(snapshot: DataFrame, changes: DataFrame, out_path: str) -> DataFrame:
    """Apply the feed and write the new snapshot to ``out_path`` (never the input path).

    The output is a pure function of the inputs, so a rerun, or a run with
    replayed changes, writes the same snapshot. The written table is returned.
    """
    apply_changes(snapshot, changes).write.mode("overwrite").parquet(out_path)
    return snapshot.sparkSession.read.parquet(out_path)


def apply_order_changes(spark: SparkSession, base: str) -> DataFrame:
    out = f"{new_run_dir(spark, 'order_snapshot')}/snapshot"
    return write_new_snapshot(table(spark, base, "shop_orders"), table(spark, base, "order_changes"), out)


APPLY_ORDER_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
j AS (SELECT coalesce(o.order_id, w.order_id) AS order_id, o.account_ref, o.store_id,
        CASE WHEN w.seq IS NOT NULL THEN w.status ELSE o.status END AS status,
        CASE WHEN w.seq IS NOT NULL THEN w.total_amount ELSE o.total_amount END AS total_amount,
        o.order_ts, w.seq AS last_seq, w.op
      FROM shop_orders o FULL JOIN w ON o.order_id = w.order_id)
SELECT order_id, account_ref, store_id, status, total_amount, order_ts, last_seq FROM j
WHERE op IS NULL OR op <> 'D'
"""


def reconcile_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two order snapshots by order id on status and total."""
    r = reconcile(before, after, "order_id", ("status", "total_amount"))
    return r.select(
        "order_id", "state", "src_status", "tgt_status",
        F.col("src_total_amount").alias("src_total"), F.col("tgt_total_amount").alias("tgt_total"),
    )


def reconcile_order_snapshots(spark: SparkSession, base: str) -> DataFrame:
    orders = table(spark, base, "shop_orders")
    return reconcile_snapshots(orders, apply_changes(orders, table(spark, base, "order_changes")))


RECONCILE_ORDER_SNAPSHOTS_SQL = f"""
WITH t AS ({APPLY_ORDER_CHANGES_SQL})
SELECT coalesce(s.order_id, t.order_id) AS order_id,
  CASE WHEN t.order_id IS NULL THEN 'missing' WHEN s.order_id IS NULL THEN 'extra'
       WHEN s.status IS NOT DISTINCT FROM t.status AND s.total_amount IS NOT DISTINCT FROM t.total_amount THEN 'equal'
       ELSE 'changed' END AS state,
  s.status AS src_status, t.status AS tgt_status, s.total_amount AS src_total, t.total_amount AS tgt_total
FROM shop_orders s FULL JOIN t ON s.order_id = t.order_id
"""

AS_OF = dt.datetime(2025, 7, 1)


def order_status_as_of(spark: SparkSession, base: str) -> DataFrame:
    return state_as_of(table(spark, base, "order_changes"), AS_OF)


ORDER_STATUS_AS_OF_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes WHERE changed_at < TIMESTAMP '2025-07-01'),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1)
SELECT order_id, op <> 'D' AS is_present, CASE WHEN op <> 'D' THEN status END AS status,
  CASE WHEN op <> 'D' THEN total_amount END AS total_amount, changed_at, seq FROM w
"""


def status_transitions(changes: DataFrame) -> DataFrame:
    """Counts of (previous status, new status) pairs recorded in the feed."""
    c = (
        changes.where(F.col("op").isin("I", "U") & F.col("status").isNotNull())
        .distinct()
        .select("order_id", "seq", "status", "change_id")
    )
    # Each order's changes in seq order; split by range, so one order with a
    # very long history is not a single task.
    positioned = keyed_positions(c, "order_id", [F.col("seq"), F.col("change_id")])
    pairs = with_neighbours(positioned, "order_id", ["status"], nxt=False).select(
        "order_id", F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("order_id").alias("n_orders"))


def order_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    return status_transitions(table(spark, base, "order_changes"))


ORDER_STATUS_TRANSITIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes WHERE op IN ('I', 'U') AND status IS NOT NULL),
p AS (SELECT order_id, lag(status) OVER (PARTITION BY order_id ORDER BY seq) AS from_status, status AS to_status FROM c)
SELECT from_status, to_status, count(*) AS n, count(DISTINCT order_id) AS n_orders FROM p GROUP BY ALL
"""

MIN_PLAUSIBLE_ORDER_TS = dt.datetime(2000, 1, 1)


def order_rule_counts(orders: DataFrame, lines: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Violations of the order and order-line rules, one row per rule."""
    store_ids = bounded_broadcast(stores.select(F.col("store_id").alias("_sid")))
    o = orders.join(store_ids, F.col("store_id") == F.col("_sid"), "left")
    both_ts = F.col("ship_ts").isNotNull() & F.col("order_ts").isNotNull()
    has_total = F.col("total_amount").isNotNull()
    order_rules = rule_counts(o, [
        ("account_ref_present", F.lit(True), F.col("account_ref").isNull()),
        ("store_known", F.lit(True), F.col("_sid").isNull()),
        ("ship_after_order", both_ts, F.col("ship_ts") < F.col("order_ts")),
        ("total_non_negative", has_total, F.col("total_amount") < 0),
        ("order_ts_plausible", F.lit(True), F.col("order_ts") < F.lit(MIN_PLAUSIBLE_ORDER_TS)),
    ])
    ids = orders.select(F.col("order_id").alias("_oid")).distinct()
    skus = products.select("sku", F.col("sku").alias("_sku")).distinct()
    lj = join_per_key(lines.select("order_id", "line_no", "sku", "unit_price").join(ids, F.col("order_id") == F.col("_oid"), "left"),
                      skus, "sku", "left")
    line_rules = rule_counts(lj, [
        ("line_has_order", F.lit(True), F.col("_oid").isNull()),
        ("line_price_present", F.lit(True), F.col("unit_price").isNull()),
        ("sku_known", F.lit(True), F.col("_sku").isNull()),
    ])

    def copies(df: DataFrame, keys, rule: str) -> DataFrame:
        g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
        return g.agg(
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n_checked"),
            F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).cast("bigint").alias("n_failed"),
        )

    return (
        copies(orders, ["order_id"], "order_id_unique")
        .unionByName(order_rules)
        .unionByName(line_rules)
        .unionByName(copies(lines, list(LINE_COLUMNS), "line_unique"))
    )


def order_quality_checks(spark: SparkSession, base: str) -> DataFrame:
    return order_rule_counts(*[table(spark, base, n) for n in ("shop_orders", "order_lines", "stores", "products")])


ORDER_QUALITY_CHECKS_SQL = """
SELECT 'order_id_unique' AS rule, count(*) AS n_checked,
  count(*) FILTER (WHERE order_id IN (SELECT order_id FROM shop_orders GROUP BY 1 HAVING count(*) > 1)) AS n_failed FROM shop_orders
UNION ALL SELECT 'account_ref_present', count(*), count(*) FILTER (WHERE account_ref IS NULL) FROM shop_orders
UNION ALL SELECT 'store_known', count(*), count(*) FILTER (WHERE store_id NOT IN (SELECT store_id FROM stores)) FROM shop_orders
UNION ALL SELECT 'ship_after_order', count(*) FILTER (WHERE ship_ts IS NOT NULL AND order_ts IS NOT NULL),
  count(*) FILTER (WHERE ship_ts < order_ts) FROM shop_orders
UNION ALL SELECT 'total_non_negative', count(total_amount), count(*) FILTER (WHERE total_amount < 0) FROM shop_orders
UNION ALL SELECT 'order_ts_plausible', count(*), count(*) FILTER (WHERE order_ts < TIMESTAMP '2000-01-01') FROM shop_orders
UNION ALL SELECT 'line_has_order', count(*), count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders)) FROM order_lines
UNION ALL SELECT 'line_price_present', count(*), count(*) FILTER (WHERE unit_price IS NULL) FROM order_lines
UNION ALL SELECT 'line_unique', (SELECT count(*) FROM order_lines),
  (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM order_lines GROUP BY order_id, line_no, sku, item_desc, qty, unit_price, discount_pct, tax_rate, line_status HAVING count(*) > 1))
UNION ALL SELECT 'sku_known', count(*), count(*) FILTER (WHERE sku NOT IN (SELECT sku FROM products)) FROM order_lines
"""


# --- backlog ------------------------------------------------------------------------------------

def backlog_by_day(changes: DataFrame) -> DataFrame:
    """Orders in each status at the end of every calendar day, and how many entered it that day.

    An order's state changes on few days, so it is written as events: one more in the new status, one less in the old.
    Summed by day and status, the events number at most days times statuses, and running totals along the calendar
    give the backlog. The work grows with the changes, never with orders times days.
    """
    latest = F.max(F.struct("seq", "change_id", "op", "status")).alias("last")
    ends = changes.groupBy("order_id", F.to_date("changed_at").alias("day")).agg(latest)
    # a change that arrives late can be dated after one with a higher number, which then stays in force
    so_far = Window.partitionBy("order_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    state = F.when(F.col("last.op") != "D", F.struct("last.status"))
    states = ends.withColumn("last", F.max("last").over(so_far)).select("order_id", "day", state.alias("state"))
    before = F.lag("state").over(Window.partitionBy("order_id").orderBy("day"))
    moves = states.withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before")))
    events = moves.select("day", F.explode(F.array(
        F.struct(F.col("state").alias("held"), F.lit(1).alias("step")), F.struct(F.col("before").alias("held"), F.lit(-1).alias("step")))).alias("e"))
    daily = (events.where("e.held IS NOT NULL").groupBy("day", F.col("e.held.status").alias("status"))
             .agg(F.sum("e.step").alias("change"), F.count_if(F.col("e.step") > 0).alias("n_entered")))
    by_day = Window.partitionBy("status").orderBy("day")
    last_day = F.lit(changes.agg(F.to_date(F.max("changed_at"))).first()[0]).cast("date")
    spans = (daily.withColumn("n_orders", F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("next_day", F.lead("day").over(by_day))
             .withColumn("until", F.coalesce(F.date_sub("next_day", 1), last_day)).where("n_orders > 0"))
    return (spans.withColumn("on", F.explode(F.sequence("day", "until")))
            .select(F.col("on").alias("day"), "status", "n_orders", F.when(F.col("on") == F.col("day"), F.col("n_entered")).otherwise(0).alias("n_entered")))


def daily_order_backlog(spark: SparkSession, base: str) -> DataFrame:
    return backlog_by_day(table(spark, base, "order_changes"))


DAILY_ORDER_BACKLOG_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM order_changes),
s AS (SELECT day, order_id, arg_max({'op': op, 'status': status}, (seq, change_id)) AS c
      FROM days JOIN order_changes ON changed_at < day + INTERVAL 1 DAY GROUP BY ALL),
h AS (SELECT day, order_id, c.status AS status FROM s WHERE c.op <> 'D')
SELECT h.day, h.status, count(*) AS n_orders, count(*) FILTER (WHERE y.order_id IS NULL) AS n_entered
FROM h LEFT JOIN h y ON y.order_id = h.order_id AND y.day = h.day - 1 AND y.status IS NOT DISTINCT FROM h.status
GROUP BY h.day, h.status
"""
