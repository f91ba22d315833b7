"""Upkeep of stored order tables: archiving finished orders, and updating a stale copy."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import wall_clock
from ledgerloom.operators.upsert import apply_changes
from ledgerloom.plans.changes import APPLY_ORDER_CHANGES_SQL
from ledgerloom.session import bounded_broadcast, cut_lineage, new_run_dir, table

# --- archive ---------------------------------------------------------------------------------------

ARCHIVE_BEFORE = dt.datetime(2024, 7, 1)

_FINISHED = "coalesce(order_ts < archive_before AND lower(trim(status)) IN ('delivered', 'cancelled', 'returned'), false)"

# One procedure of several statements. Views and folders are named per run; the cutoff is a bound parameter.
_ARCHIVE = """
BEGIN
  DECLARE latest TIMESTAMP_NTZ;
  DECLARE archive_before TIMESTAMP_NTZ;
  DECLARE n_before BIGINT;
  DECLARE n_after BIGINT;
  SET archive_before = CAST(:cutoff AS TIMESTAMP_NTZ);
  SET latest = (SELECT max(order_ts) FROM {tag}_orders);
  IF archive_before IS NULL OR latest IS NULL OR archive_before > latest THEN
    SELECT raise_error(concat('cutoff ', coalesce(string(archive_before), 'missing'), ' is not up to the latest order, ', coalesce(string(latest), 'none')));
  END IF;

  INSERT OVERWRITE DIRECTORY '{folder}/archived_orders' USING parquet SELECT * FROM {tag}_orders WHERE {finished};
  INSERT OVERWRITE DIRECTORY '{folder}/kept_orders' USING parquet SELECT * FROM {tag}_orders WHERE NOT {finished};
  INSERT OVERWRITE DIRECTORY '{folder}/archived_lines' USING parquet
    SELECT * FROM {tag}_lines WHERE order_id IN (SELECT order_id FROM parquet.`{folder}/archived_orders`);
  INSERT OVERWRITE DIRECTORY '{folder}/kept_lines' USING parquet
    SELECT l.* FROM {tag}_lines l LEFT ANTI JOIN parquet.`{folder}/archived_orders` a ON a.order_id = l.order_id;

  SET n_before = (SELECT count(*) FROM {tag}_orders) + (SELECT count(*) FROM {tag}_lines);
  SET n_after = (SELECT count(*) FROM parquet.`{folder}/archived_orders`) + (SELECT count(*) FROM parquet.`{folder}/kept_orders`)
              + (SELECT count(*) FROM parquet.`{folder}/archived_lines`) + (SELECT count(*) FROM parquet.`{folder}/kept_lines`);
  IF n_before <> n_after THEN
    SELECT raise_error(concat('archived and kept rows are ', n_after, ', the input had ', n_before));
  END IF;
END
"""

_ARCHIVE_REPORT = """
WITH orders AS (SELECT *, true AS is_archived FROM parquet.`{folder}/archived_orders` UNION ALL SELECT *, false FROM parquet.`{folder}/kept_orders`),
lines AS (SELECT order_id, count(*) AS n_lines FROM
            (SELECT order_id FROM parquet.`{folder}/archived_lines` UNION ALL SELECT order_id FROM parquet.`{folder}/kept_lines`) GROUP BY order_id)
SELECT year(o.order_ts) AS order_year, coalesce(o.is_archived, false) AS is_archived, count(o.order_id) AS n_orders,
       coalesce(sum(l.n_lines), 0) AS n_lines, coalesce(sum(o.total_amount), 0D) AS total_amount
FROM orders o FULL JOIN lines l ON l.order_id = o.order_id GROUP BY 1, 2
"""


def archive_orders(orders: DataFrame, lines: DataFrame, folder: str, cutoff: dt.datetime | None) -> DataFrame:
    """Move finished orders from before ``cutoff``, with their lines, to an archive; account for every row.

    Writes ``archived_orders``, ``archived_lines``, ``kept_orders`` and ``kept_lines`` under ``folder``, never over the
    input. Fails before writing anything if ``cutoff`` is missing or later than the latest order. Archiving the kept
    tables again moves nothing, and repeating a run into the same folder replaces its own output.
    """
    spark, tag = orders.sparkSession, f"archive_{uuid.uuid4().hex[:10]}"
    views = {"orders": orders, "lines": lines}
    for name, rows in views.items():
        rows.createOrReplaceTempView(f"{tag}_{name}")
    try:
        spark.sql(_ARCHIVE.format(tag=tag, folder=folder, finished=_FINISHED), args={"cutoff": cutoff and cutoff.isoformat(sep=" ")})
    finally:
        for name in views:
            spark.catalog.dropTempView(f"{tag}_{name}")
    return spark.sql(_ARCHIVE_REPORT.format(folder=folder))


def archive_closed_orders(spark: SparkSession, base: str) -> DataFrame:
    return archive_orders(table(spark, base, "shop_orders"), table(spark, base, "order_lines"), new_run_dir(spark, "archive"), ARCHIVE_BEFORE)


ARCHIVE_CLOSED_ORDERS_SQL = """
WITH o AS (SELECT *, order_ts < TIMESTAMP '2024-07-01' AND lower(trim(status)) IN ('delivered', 'cancelled', 'returned') AS is_archived FROM shop_orders),
l AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY 1)
SELECT CAST(year(order_ts) AS INT) AS order_year, is_archived, count(*) AS n_orders, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_lines, coalesce(sum(total_amount), 0) AS total_amount
FROM o LEFT JOIN l USING (order_id) GROUP BY 1, 2
UNION ALL
SELECT NULL, false, 0, CAST(sum(n) AS BIGINT), 0 FROM l ANTI JOIN o USING (order_id) HAVING count(*) > 0
"""


# --- updating a copy -------------------------------------------------------------------------------------

COPY_AS_OF = dt.datetime(2025, 12, 25)
#: Rows that share one digest, on average. Fewer rows make more digests, but less to exchange for a single change.
ROWS_PER_DIGEST = 32


def bucket_digests(rows: DataFrame, bucket: Column) -> DataFrame:
    """One row for each bucket: its number of rows and two sums over row hashes, which don't depend on the rows' order."""
    code = F.xxhash64(*(F.struct(F.col(c).isNull(), F.col(c)) for c in sorted(rows.columns)))
    low, high = code.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright(code, 32)
    return rows.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"), F.sum(low).alias("low"), F.sum(high).alias("high"), F.bit_xor(code).alias("mixed"))


def differing_rows(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """``key, action, source`` for each key on which two tables differ; ``source`` is its row there, null for a delete.

    Both sides are summed up in place by buckets of the key. Only digests are compared first, then the rows of those
    buckets that differ; all other rows stay where they are.
    """
    n_buckets = max(64, source.count() // ROWS_PER_DIGEST)
    bucket = F.pmod(F.xxhash64(key), F.lit(n_buckets))
    names = ("n", "low", "high", "mixed")
    ours, theirs = bucket_digests(source, bucket), bucket_digests(copy, bucket).withColumnsRenamed({n: f"_{n}" for n in names})
    same = F.lit(True)
    for n in names:
        same = same & F.col(n).eqNullSafe(F.col(f"_{n}"))
    changed = bounded_broadcast(cut_lineage(ours.join(theirs, "bucket", "full").where(~same).select("bucket")))

    def affected(rows: DataFrame, name: str) -> DataFrame:
        own = rows.withColumn("bucket", bucket).join(changed, "bucket", "left_semi")
        return own.select(key, F.struct(*sorted(rows.columns)).alias(name))

    both = affected(source, "source").join(affected(copy, "copy"), key, "full").where(~F.col("source").eqNullSafe(F.col("copy")))
    action = F.when(F.col("copy").isNull(), "insert").when(F.col("source").isNull(), "delete").otherwise("update")
    return both.select(key, action.alias("action"), "source")


def sync_copy(source: DataFrame, copy: DataFrame, key: str, path: str) -> DataFrame:
    """Write the updated copy to ``path`` and return what differed: unchanged rows are copied, the others exchanged."""
    differences = cut_lineage(differing_rows(source, copy, key))
    stay = copy.join(bounded_broadcast(differences.select(key)), key, "left_anti")
    stay.unionByName(differences.where("source IS NOT NULL").select("source.*")).write.parquet(path)
    return differences


def sync_order_copy(spark: SparkSession, base: str) -> DataFrame:
    """Update a copy of the order snapshot that lacks the changes ingested last."""
    orders, changes, folder = table(spark, base, "shop_orders"), table(spark, base, "order_changes"), new_run_dir(spark, "order_copy")
    sides = {"source": changes, "stale": changes.where(F.col("ingested_at") < wall_clock(COPY_AS_OF))}
    for name, feed in sides.items():
        apply_changes(orders, feed).write.parquet(f"{folder}/{name}")
    source, stale = (spark.read.parquet(f"{folder}/{name}") for name in sides)
    return sync_copy(source, stale, "order_id", f"{folder}/updated").select(
        "order_id", "action", *(F.col(f"source.{c}").alias(c) for c in ("status", "total_amount", "last_seq")))


SYNC_ORDER_COPY_SQL = f"""
WITH s AS ({APPLY_ORDER_CHANGES_SQL}),
c AS ({APPLY_ORDER_CHANGES_SQL.replace("FROM order_changes", "FROM order_changes WHERE ingested_at < TIMESTAMP '2025-12-25'")}),
d AS (SELECT order_id FROM ((SELECT * FROM s EXCEPT SELECT * FROM c) UNION ALL (SELECT * FROM c EXCEPT SELECT * FROM s)) GROUP BY 1)
SELECT d.order_id, CASE WHEN c.order_id IS NULL THEN 'insert' WHEN s.order_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       s.status, s.total_amount, s.last_seq
FROM d LEFT JOIN s ON s.order_id = d.order_id LEFT JOIN c ON c.order_id = d.order_id
"""
