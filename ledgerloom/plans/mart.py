"""Sales star schema: a line fact keyed to versioned accounts, products and stores.

Each dimension has a member for "unknown", so every fact has all its keys and a
join to a dimension neither drops nor multiplies facts. The load checks that
before it returns, and keeps the lines it leaves out, with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import calendar_date
from ledgerloom.functions.keys import account_key
from ledgerloom.operators.joins import join_per_key
from ledgerloom.operators.sequence import keyed_positions, keyed_running
from ledgerloom.plans.accounts import ACCOUNT_HISTORY_SCD2_SQL, history_scd2
from ledgerloom.plans.catalog import line_money
from ledgerloom.plans.lines import LINE_COLUMNS
from ledgerloom.session import bounded_broadcast, new_run_dir, table

UNKNOWN = -1
FACT_COLUMNS = ("order_id", "line_no", "order_date", "account_version_key", "product_key", "store_key", "qty", "net", "tax_amount")
_SINCE_EVER = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def version_keys(versions: DataFrame, orders: DataFrame) -> DataFrame:
    """``order_id, account_version_key``: the account version in force at each order, or the unknown member.

    In force is the version that became valid last, at or before the order; before all of them, the first version.
    Versions and orders of an account form one time line, split by range, on which a running maximum carries the
    version along. So no order is paired with all versions of its account, and a large account spans many tasks.
    """
    fields = ("_at", "_order", "_valid_from", "_version", "_key", "order_id")
    ever = F.expr(_SINCE_EVER)
    none = {t: F.lit(None).cast(t) for t in ("bigint", "timestamp_ntz", "int")}
    dated = versions.where("valid_from IS NOT NULL").select(
        "account_key", F.col("valid_from").alias("_at"), F.lit(1).alias("_order"), F.col("valid_from").alias("_valid_from"),
        F.col("version_no").alias("_version"), F.col("crm_row_id").alias("_key"), none["bigint"].alias("order_id"))
    first = versions.where("version_no = 1").select(
        "account_key", ever.alias("_at"), F.lit(0).alias("_order"), ever.alias("_valid_from"),
        F.lit(0).alias("_version"), F.col("crm_row_id").alias("_key"), none["bigint"].alias("order_id"))
    placed = orders.where("account_ref IS NOT NULL").select(
        account_key().alias("account_key"), F.col("order_ts").alias("_at"), F.lit(2).alias("_order"), none["timestamp_ntz"].alias("_valid_from"),
        none["int"].alias("_version"), none["bigint"].alias("_key"), "order_id")
    line = keyed_positions(first.unionByName(dated).unionByName(placed), "account_key", [F.col(c) for c in fields if c != "_valid_from"])
    version = F.when(F.col("_key").isNotNull(), F.struct("_valid_from", "_version", "_key"))
    found = keyed_running(line, "account_key", {"_in_force": ("max", version)})
    return found.where("order_id IS NOT NULL").select("order_id", F.coalesce("_in_force._key", F.lit(UNKNOWN)).alias("account_version_key"))


def with_unknown(members: DataFrame, key: str) -> DataFrame:
    """Add the member that stands for a missing match: all its other columns are null."""
    spark = members.sparkSession
    unknown = spark.range(1).select(*(F.lit(UNKNOWN if f.name == key else None).cast(f.dataType).alias(f.name) for f in members.schema))
    return members.unionByName(unknown)


def check_keys(facts: DataFrame, dimension: DataFrame, key: str) -> None:
    """Fail if a member's key is repeated, or a fact's key has no member."""
    repeated = dimension.groupBy(key).count().where("count > 1").select(key)
    missing = facts.select(key).distinct().join(dimension.select(key), key, "left_anti")
    for problem, keys in (("repeated", repeated), ("missing", missing)):
        found = [r[0] for r in keys.limit(5).collect()]
        if found:
            raise ValueError(f"{key} {problem} in its dimension: {', '.join(map(str, found))}")


def sales_mart(lines: DataFrame, orders: DataFrame, crm: DataFrame, products: DataFrame, stores: DataFrame, out_dir: str) -> DataFrame:
    """Write ``facts``, ``accounts``, ``products``, ``stores`` and ``left_out`` under ``out_dir``; returns the facts.

    A fact is a distinct line with a price that is not void and whose order exists. ``left_out`` has all other lines
    with a ``reason``; ``n_rows`` says how many rows of the input one stands for, so both tables account for every line.
    """
    spark = lines.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    versions = stored(with_unknown(history_scd2(crm).withColumn("account_version_key", F.col("crm_row_id")), "account_version_key"), "accounts")
    product_members = stored(with_unknown(products.withColumn("product_key", F.col("product_id")), "product_key"), "products")
    store_members = stored(with_unknown(stores.withColumn("store_key", F.col("store_id")), "store_key"), "stores")

    placed = orders.join(version_keys(versions.where("crm_row_id IS NOT NULL"), orders), "order_id", "left").select(
        "order_id", "store_id", calendar_date("order_ts").alias("order_date"), F.coalesce("account_version_key", F.lit(UNKNOWN)).alias("account_version_key"),
        F.lit(True).alias("_placed"))
    copies = lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows")).join(placed, "order_id", "left")
    reason = (F.when(F.col("line_status") == "void", "void").when(F.col("unit_price").isNull(), "no_price")
              .when(F.col("_placed").isNull(), "no_order"))
    staged = stored(copies.withColumn("reason", reason), "staged")
    repeated = staged.where("reason IS NULL AND n_rows > 1").withColumns({"reason": F.lit("repeated"), "n_rows": F.col("n_rows") - 1})
    stored(staged.where("reason IS NOT NULL").unionByName(repeated).select(*LINE_COLUMNS, "reason", "n_rows"), "left_out")

    sku = F.upper(F.trim("sku"))
    by_sku = products.groupBy(sku.alias("sku_key")).agg(F.min("product_id").alias("product_key"))
    shop = bounded_broadcast(stores.select("store_id", F.col("store_id").alias("store_key")))
    found = join_per_key(staged.where("reason IS NULL").withColumn("sku_key", sku), by_sku, "sku_key", "left").join(shop, "store_id", "left")
    keys = [F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("product_key", "store_key")]
    facts = stored(line_money(found, "order_date", "account_version_key", "qty", *keys).select(*FACT_COLUMNS), "facts")
    for key, dimension in (("account_version_key", versions), ("product_key", product_members), ("store_key", store_members)):
        check_keys(facts, dimension, key)
    return facts


def load_sales_mart(spark: SparkSession, base: str) -> DataFrame:
    return sales_mart(*(table(spark, base, n) for n in ("order_lines", "shop_orders", "crm_accounts", "products", "stores")),
                      new_run_dir(spark, "sales_mart"))


LOAD_SALES_MART_SQL = f"""
WITH v AS ({ACCOUNT_HISTORY_SCD2_SQL.strip()}),
o AS (SELECT *, upper(trim(account_ref)) AS account_key FROM shop_orders),
f AS (SELECT o.order_id, arg_max(v.crm_row_id, (v.valid_from, v.version_no)) AS k
      FROM o JOIN v ON v.account_key = o.account_key AND v.valid_from <= o.order_ts GROUP BY 1),
p AS (SELECT upper(trim(sku)) AS sku_key, min(product_id) AS product_key FROM products GROUP BY 1),
m AS (SELECT DISTINCT * FROM order_lines WHERE line_status <> 'void' AND unit_price IS NOT NULL),
a AS (SELECT *, qty * round(unit_price::DECIMAL(18,3), 2)::DECIMAL(12,2) AS gross, coalesce(discount_pct, 0)::DECIMAL(4,2) AS d, tax_rate::DECIMAL(4,2) AS t FROM m)
SELECT a.order_id, a.line_no, CAST(o.order_ts AS DATE) AS order_date, coalesce(f.k, v1.crm_row_id, -1) AS account_version_key,
  coalesce(p.product_key, -1) AS product_key, coalesce(s.store_id, -1) AS store_key, a.qty,
  (gross - round(gross * d, 2))::DECIMAL(14,2) AS net, round((gross - round(gross * d, 2)) * t, 2)::DECIMAL(14,2) AS tax_amount
FROM a JOIN o USING (order_id) LEFT JOIN f USING (order_id) LEFT JOIN v v1 ON v1.account_key = o.account_key AND v1.version_no = 1
LEFT JOIN p ON p.sku_key = upper(trim(a.sku)) LEFT JOIN stores s ON s.store_id = o.store_id
"""
