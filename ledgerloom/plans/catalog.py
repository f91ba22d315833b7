"""Product, sku and category reports over order lines.

Lines meet products on ``sku``. A sku listed under several product ids uses the
lowest id, so the product side is first reduced to one row per sku. The
product table grows with the catalog: it is broadcast while it is small, and
otherwise very frequent skus (shipping fees are a tenth of all lines) are dealt
over many tasks, or lines are added up per sku before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.keys import account_key
from ledgerloom.functions.money import safe_ratio
from ledgerloom.functions.text import code_points
from ledgerloom.operators.dependencies import exceptions_of, find_dependencies
from ledgerloom.operators.hierarchy import ancestor_pairs, tree_paths, tree_walk
from ledgerloom.operators.joins import join_per_key
from ledgerloom.plans.lines import COUNTED_LINES_SQL, LINE_COLUMNS, counted_lines, distinct_lines
from ledgerloom.session import bounded_broadcast, cut_lineage, new_run_dir, table

# Service skus (shipping, gift card, bag) that are not merchandise.
SERVICE_SKUS = ("SHIP-STD", "SHIP-EXP", "GIFT-25", "BAG-01")


def sku_products(products: DataFrame) -> DataFrame:
    """One row per sku: the lowest product id listed for it and that product's category.

    No broadcast is forced: the frame is an aggregate, and adaptive execution
    broadcasts it at run time when its measured size is small.
    """
    first = products.groupBy("sku").agg(F.min(F.struct("product_id", "category_id")).alias("_p"))
    return first.select("sku", F.col("_p.product_id").alias("product_id"),
                        F.col("_p.category_id").alias("category_id"))


PRODUCT_PER_SKU_SQL = """
sku_product AS (SELECT sku, min(product_id) AS product_id FROM products GROUP BY sku),
sku_cat AS (SELECT s.sku, s.product_id, p.category_id FROM sku_product s JOIN products p USING (product_id))"""


# --- price statistics ---------------------------------------------------------------

def price_stats(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Mean, sample deviation and variance of sold prices, and price-quantity correlation."""
    ok = distinct_lines(lines.where((F.col("line_status") == "ok") & F.col("unit_price").isNotNull()))
    m = join_per_key(ok, sku_products(products), "sku").where(F.col("category_id").isNotNull())
    g = m.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("unit_price").alias("mean_price"),
        F.stddev_samp("unit_price").alias("sd_price"),
        F.var_samp("unit_price").alias("var_price"),
        F.var_samp(F.col("qty").cast("double")).alias("_var_qty"),
        F.covar_samp("unit_price", F.col("qty").cast("double")).alias("_cov"),
    )
    # Pearson correlation as covariance over both deviations; a zero variance
    # leaves it undefined (null) instead of dividing by zero.
    defined = (F.col("n") >= 2) & (F.col("var_price") > 0) & (F.col("_var_qty") > 0)
    corr = F.try_divide(F.col("_cov"), F.sqrt(F.col("var_price") * F.col("_var_qty")))
    return g.select(
        "category_id", "n", "mean_price", "sd_price", "var_price",
        F.when(defined, corr).alias("corr_price_qty"),
    )


def price_stats_by_category(spark: SparkSession, base: str) -> DataFrame:
    return price_stats(table(spark, base, "order_lines"), table(spark, base, "products"))


PRICE_STATS_BY_CATEGORY_SQL = f"""
WITH {PRODUCT_PER_SKU_SQL},
l AS (SELECT DISTINCT * FROM order_lines WHERE line_status = 'ok' AND unit_price IS NOT NULL)
SELECT category_id, count(*) AS n, avg(unit_price) AS mean_price, stddev_samp(unit_price) AS sd_price,
  var_samp(unit_price) AS var_price,
  CASE WHEN var_samp(unit_price) > 0 AND var_samp(qty) > 0 THEN corr(unit_price, qty) END AS corr_price_qty
FROM l JOIN sku_cat USING (sku) WHERE category_id IS NOT NULL GROUP BY category_id
"""


# --- sku dimension ---------------------------------------------------------------------

def sku_dimension(lines: DataFrame) -> DataFrame:
    """Per sku: most frequent description (tie: smallest), variants and line count."""
    per_desc = distinct_lines(lines).groupBy("sku", "item_desc").agg(F.count(F.lit(1)).alias("_c"))
    return per_desc.groupBy("sku").agg(
        F.min(F.struct((-F.col("_c")).alias("_neg"), F.col("item_desc"))).alias("_best"),
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("_c").alias("n_lines"),
    ).select("sku", F.col("_best.item_desc").alias("item_desc"), "n_variants", "n_lines")


def split_dimension(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the line fact (without descriptions) and the sku dimension; return both read back."""
    spark = lines.sparkSession
    fact_cols = [c for c in LINE_COLUMNS if c != "item_desc"]
    distinct_lines(lines).select(*fact_cols).write.mode("overwrite").parquet(f"{out_dir}/line_fact")
    sku_dimension(lines).write.mode("overwrite").parquet(f"{out_dir}/sku_dim")
    return spark.read.parquet(f"{out_dir}/line_fact"), spark.read.parquet(f"{out_dir}/sku_dim")


def split_sku_dimension(spark: SparkSession, base: str) -> DataFrame:
    _, dim = split_dimension(table(spark, base, "order_lines"), new_run_dir(spark, "split_sku_dimension"))
    return dim


SPLIT_SKU_DIMENSION_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
d AS (SELECT sku, item_desc, count(*) AS c FROM l GROUP BY ALL)
SELECT sku, arg_min(item_desc, (-c, item_desc)) AS item_desc, count(*) AS n_variants, sum(c)::BIGINT AS n_lines
FROM d GROUP BY sku
"""


# --- sku text parts ----------------------------------------------------------------------

SHORT_NAME_LEN = 20


def sku_text_parts(products: DataFrame) -> DataFrame:
    """Sku prefix and number, name length and a shortened name per product."""
    rest = F.regexp_extract("sku", r"(?s)^[^-]*-(.*)\z", 1)
    has_dash = F.col("sku").contains("-")
    number = F.when(has_dash & rest.rlike(r"^[0-9]+\z"), rest.try_cast("bigint"))
    name_len = code_points("product_name")
    short = F.when(
        name_len > SHORT_NAME_LEN,
        F.concat(F.substring("product_name", 1, SHORT_NAME_LEN), F.lit("...")),
    ).otherwise(F.col("product_name"))
    return products.select(
        "product_id",
        F.substring_index("sku", "-", 1).alias("sku_prefix"),
        number.alias("sku_number"),
        name_len.cast("int").alias("name_len"),
        short.alias("name_short"),
    )


def sku_parts(spark: SparkSession, base: str) -> DataFrame:
    return sku_text_parts(table(spark, base, "products"))


SKU_PARTS_SQL = """
SELECT product_id, split_part(sku, '-', 1) AS sku_prefix,
  CASE WHEN regexp_matches(sku, '^[^-]*-[0-9]+$') THEN TRY_CAST(regexp_extract(sku, '^[^-]*-(.*)$', 1) AS BIGINT) END AS sku_number,
  CAST(length(product_name) AS INT) AS name_len,
  CASE WHEN length(product_name) > 20 THEN substr(product_name, 1, 20) || '...' ELSE product_name END AS name_short
FROM products
"""


# --- sku ranking ---------------------------------------------------------------------------

def sku_ranking(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Row number, rank and dense rank of skus by revenue within their category.

    The window runs over (category, sku) revenue rows, one per sku, so its
    partitions are bounded by the catalog, not by line volume.
    """
    rev = (
        counted_lines(lines, orders).groupBy("sku").agg(F.sum("line_net").alias("revenue"))
        .join(sku_products(products), "sku").where(F.col("category_id").isNotNull())
    )
    w = Window.partitionBy("category_id").orderBy(F.desc("revenue"), F.asc("sku"))
    wr = Window.partitionBy("category_id").orderBy(F.desc("revenue"))
    return rev.select(
        "category_id", "sku", "revenue",
        F.row_number().over(w).cast("bigint").alias("rn"),
        F.rank().over(wr).cast("bigint").alias("rnk"),
        F.dense_rank().over(wr).cast("bigint").alias("dense_rnk"),
    )


def sku_rank_by_category(spark: SparkSession, base: str) -> DataFrame:
    return sku_ranking(table(spark, base, "order_lines"), table(spark, base, "shop_orders"),
                       table(spark, base, "products"))


SKU_RANK_BY_CATEGORY_SQL = f"""
WITH {COUNTED_LINES_SQL}, {PRODUCT_PER_SKU_SQL},
r AS (SELECT category_id, sku, sum(line_net) AS revenue FROM counted JOIN sku_cat USING (sku)
      WHERE category_id IS NOT NULL GROUP BY ALL)
SELECT category_id, sku, revenue,
  row_number() OVER (PARTITION BY category_id ORDER BY revenue DESC, sku) AS rn,
  rank() OVER (PARTITION BY category_id ORDER BY revenue DESC) AS rnk,
  dense_rank() OVER (PARTITION BY category_id ORDER BY revenue DESC) AS dense_rnk
FROM r
"""


# --- returns ----------------------------------------------------------------------------------

def return_rates(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Returned quantity as a share of sold quantity per category."""
    sold = F.when((F.col("line_status") == "ok") & (F.col("qty") > 0), F.col("qty")).otherwise(0)
    returned = F.when((F.col("line_status") == "returned") & (F.col("qty") < 0), -F.col("qty")).otherwise(0)
    per_sku = distinct_lines(lines).groupBy("sku").agg(F.sum(sold).alias("sold"), F.sum(returned).alias("returned"))
    g = per_sku.join(sku_products(products), "sku").where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.sum("sold").cast("bigint").alias("sold_qty"), F.sum("returned").cast("bigint").alias("returned_qty"))
    return g.select("category_id", "sold_qty", "returned_qty",
                    safe_ratio(F.col("returned_qty"), F.col("sold_qty")).alias("return_rate"))


def return_rate_by_category(spark: SparkSession, base: str) -> DataFrame:
    return return_rates(table(spark, base, "order_lines"), table(spark, base, "products"))


RETURN_RATE_BY_CATEGORY_SQL = f"""
WITH {PRODUCT_PER_SKU_SQL},
g AS (SELECT category_id,
        CAST(coalesce(sum(qty) FILTER (WHERE line_status = 'ok' AND qty > 0), 0) AS BIGINT) AS sold_qty,
        CAST(coalesce(sum(-qty) FILTER (WHERE line_status = 'returned' AND qty < 0), 0) AS BIGINT) AS returned_qty
      FROM (SELECT DISTINCT * FROM order_lines) l JOIN sku_cat USING (sku) WHERE category_id IS NOT NULL GROUP BY 1)
SELECT category_id, sold_qty, returned_qty, returned_qty / nullif(sold_qty, 0) AS return_rate FROM g
"""


# --- basket pairs ----------------------------------------------------------------------------------

MIN_PAIR_BASKETS = 2


def basket_pair_counts(lines: DataFrame, orders: DataFrame, min_baskets: int = MIN_PAIR_BASKETS) -> DataFrame:
    """Pairs of skus bought together in at least ``min_baskets`` orders, with support.

    Skus in fewer than ``min_baskets`` baskets cannot be part of a frequent
    pair, so they are pruned before pairs are formed (the a-priori step).
    Pairs are then formed per order on the ``order_id`` partitioning, and
    counted with a partial aggregation.
    """
    # The baskets feed three steps (sku frequencies, pairs, basket count), so
    # they are materialized once.
    baskets = cut_lineage(
        counted_lines(lines, orders).where(~F.col("sku").isin(*SERVICE_SKUS))
        .select("order_id", "sku").distinct()
    )
    n_baskets = baskets.agg(F.count_distinct("order_id")).scalar()
    frequent = (
        baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("_c"))
        .where(F.col("_c") >= min_baskets).select("sku")
    )
    kept = baskets.join(frequent, "sku", "left_semi")
    a = kept.select("order_id", F.col("sku").alias("sku_a"))
    b = kept.select("order_id", F.col("sku").alias("sku_b"))
    pairs = a.join(b, "order_id").where(F.col("sku_a") < F.col("sku_b"))
    counts = pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("n_orders")).where(
        F.col("n_orders") >= min_baskets)
    return counts.select("sku_a", "sku_b", "n_orders", (F.col("n_orders") / n_baskets).alias("support"))


def basket_pairs(spark: SparkSession, base: str) -> DataFrame:
    return basket_pair_counts(table(spark, base, "order_lines"), table(spark, base, "shop_orders"))


BASKET_PAIRS_SQL = f"""
WITH {COUNTED_LINES_SQL},
b AS (SELECT DISTINCT order_id, sku FROM counted WHERE sku NOT IN ('SHIP-STD', 'SHIP-EXP', 'GIFT-25', 'BAG-01')),
n AS (SELECT count(DISTINCT order_id) AS nb FROM b)
SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS n_orders, count(*) / any_value(n.nb) AS support
FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku < y.sku, n
GROUP BY 1, 2 HAVING count(*) >= 2
"""


# --- enriched lines ---------------------------------------------------------------------------------

def enriched_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame, stores: DataFrame,
) -> DataFrame:
    """Order lines with their order time, product, category name and store."""
    o = orders.select("order_id", "store_id", "order_ts")
    cats = bounded_broadcast(categories.select("category_id", "category_name"))
    st = bounded_broadcast(stores.select("store_id", "store_code", "region_name"))
    return (
        join_per_key(lines.join(o, "order_id"), sku_products(products), "sku")
        .join(st, "store_id")
        .join(cats, "category_id", "left")
        .select("order_id", "line_no", "sku", "product_id", "category_name", "store_code",
                "region_name", "order_ts", "qty", "unit_price")
    )


def lines_enriched(spark: SparkSession, base: str) -> DataFrame:
    return enriched_lines(*[table(spark, base, n) for n in
                            ("order_lines", "shop_orders", "products", "categories", "stores")])


LINES_ENRICHED_SQL = f"""
WITH {PRODUCT_PER_SKU_SQL}
SELECT l.order_id, l.line_no, l.sku, s.product_id, c.category_name, st.store_code, st.region_name,
       o.order_ts, l.qty, l.unit_price
FROM order_lines l JOIN shop_orders o USING (order_id) JOIN sku_cat s USING (sku)
JOIN stores st ON st.store_id = o.store_id LEFT JOIN categories c ON c.category_id = s.category_id
"""


# --- exact decimal line amounts ------------------------------------------------------------------------

def line_money(lines: DataFrame, *others: str | F.Column) -> DataFrame:
    """Gross, discount, net and tax of every line in exact decimals, and a price tier; ``others`` are carried along."""
    p = F.round(F.col("unit_price"), 2).cast("decimal(12,2)")
    d = F.coalesce(F.col("discount_pct"), F.lit(0.0)).cast("decimal(4,2)")
    t = F.col("tax_rate").cast("decimal(4,2)")
    gross = F.col("qty").cast("decimal(10,0)") * p
    discount = F.round(gross * d, 2)
    net = gross - discount
    tax = F.round(net * t, 2)
    tier = (
        F.when(F.col("unit_price").isNull(), "unknown")
        .when(F.col("unit_price") < 10, "low")
        .when(F.col("unit_price") < 100, "mid")
        .otherwise("high")
    )
    return lines.select(
        "order_id", "line_no", "sku", *others,
        gross.cast("decimal(14,2)").alias("gross"),
        discount.cast("decimal(14,2)").alias("discount_amount"),
        net.cast("decimal(14,2)").alias("net"),
        tax.cast("decimal(14,2)").alias("tax_amount"),
        tier.alias("price_tier"),
    )


def line_amounts(spark: SparkSession, base: str) -> DataFrame:
    return line_money(table(spark, base, "order_lines"))


LINE_AMOUNTS_SQL = """
WITH a AS (SELECT order_id, line_no, sku, unit_price,
             qty * round(unit_price::DECIMAL(18,3), 2)::DECIMAL(12,2) AS gross,
             coalesce(discount_pct, 0)::DECIMAL(4,2) AS d, tax_rate::DECIMAL(4,2) AS t FROM order_lines)
SELECT order_id, line_no, sku, gross::DECIMAL(14,2) AS gross, round(gross * d, 2)::DECIMAL(14,2) AS discount_amount,
  (gross - round(gross * d, 2))::DECIMAL(14,2) AS net, round((gross - round(gross * d, 2)) * t, 2)::DECIMAL(14,2) AS tax_amount,
  CASE WHEN unit_price IS NULL THEN 'unknown' WHEN unit_price < 10 THEN 'low' WHEN unit_price < 100 THEN 'mid' ELSE 'high' END AS price_tier
FROM a
"""


# --- category hierarchy ----------------------------------------------------------------------------------

def category_tree(categories: DataFrame) -> DataFrame:
    """Root, depth and name path of every category reachable from a root."""
    return tree_paths(categories, "category_id", "parent_id", "category_name")


def category_paths(spark: SparkSession, base: str) -> DataFrame:
    return category_tree(table(spark, base, "categories"))


CATEGORY_PATHS_SQL = """
WITH RECURSIVE w(category_id, root_id, depth, path) AS (
  SELECT category_id, category_id, 0, category_name FROM categories WHERE parent_id IS NULL
  UNION ALL
  SELECT c.category_id, w.root_id, w.depth + 1, w.path || ' > ' || c.category_name
  FROM w JOIN categories c ON c.parent_id = w.category_id WHERE w.depth < 200)
SELECT category_id, root_id, CAST(depth AS INT) AS depth, path FROM w
"""


def category_subtree_revenue(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame,
) -> DataFrame:
    """Own and subtree net revenue of every reachable category."""
    walk = tree_walk(categories, "category_id", "parent_id", "category_name")
    reachable = walk.select("category_id")
    own = (
        counted_lines(lines, orders).groupBy("sku").agg(F.sum("line_net").alias("_net"))
        .join(sku_products(products), "sku")
        .groupBy("category_id").agg(F.sum("_net").alias("_own"))
    )
    own_all = reachable.join(own, "category_id", "left").select(
        "category_id", F.coalesce("_own", F.lit(0.0)).alias("own_revenue"))
    closure = ancestor_pairs(walk, "category_id")
    subtree = (
        closure.join(own_all.withColumnRenamed("category_id", "node_id"), "node_id")
        .groupBy(F.col("ancestor_id").alias("category_id")).agg(F.sum("own_revenue").alias("subtree_revenue"))
    )
    return own_all.join(subtree, "category_id").select("category_id", "own_revenue", "subtree_revenue")


def category_rollup_revenue(spark: SparkSession, base: str) -> DataFrame:
    return category_subtree_revenue(*[table(spark, base, n) for n in
                                      ("order_lines", "shop_orders", "products", "categories")])


CATEGORY_ROLLUP_REVENUE_SQL = f"""
WITH RECURSIVE w(category_id, depth) AS (
  SELECT category_id, 0 FROM categories WHERE parent_id IS NULL
  UNION ALL SELECT c.category_id, w.depth + 1 FROM w JOIN categories c ON c.parent_id = w.category_id WHERE w.depth < 200),
up(anc, node, depth) AS (
  SELECT category_id, category_id, 0 FROM w
  UNION ALL SELECT up.anc, c.category_id, up.depth + 1 FROM up JOIN categories c ON c.parent_id = up.node WHERE up.depth < 200),
{COUNTED_LINES_SQL}, {PRODUCT_PER_SKU_SQL},
own AS (SELECT w.category_id, coalesce(sum(x.line_net), 0) AS own_revenue FROM w
        LEFT JOIN (SELECT c.line_net, s.category_id FROM counted c JOIN sku_cat s USING (sku)) x USING (category_id)
        GROUP BY w.category_id)
SELECT own.category_id, own.own_revenue, (SELECT sum(o2.own_revenue) FROM up JOIN own o2 ON o2.category_id = up.node
                                          WHERE up.anc = own.category_id) AS subtree_revenue
FROM own
"""


# --- heavy-hitter skus ----------------------------------------------------------------------------------

HEAVY_SHARE = 0.01


def heavy_skus(lines: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Skus holding at least ``share`` of all order lines, with their line counts.

    Counting per sku is one partial aggregation whose state is one counter per
    sku on each task, so the counts are exact at the cost of a sketch; the
    result meets any error bound a frequency sketch would.
    """
    per = lines.groupBy("sku").agg(F.count(F.lit(1)).alias("est_count"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    return per.where(F.col("est_count") >= F.lit(share) * total).select("sku", "est_count")


def approx_top_skus(spark: SparkSession, base: str) -> DataFrame:
    return heavy_skus(table(spark, base, "order_lines"))


# --- bag difference and orphans -------------------------------------------------------------------------

def extra_copies(lines: DataFrame) -> DataFrame:
    """Rows posted more than once, with the number of extra copies (bag difference)."""
    return (
        lines.groupBy(*LINE_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("n_extra"))
        .where(F.col("n_extra") > 0)
    )


def extra_line_copies(spark: SparkSession, base: str) -> DataFrame:
    return extra_copies(table(spark, base, "order_lines"))


EXTRA_LINE_COPIES_SQL = """
SELECT *, count(*) - 1 AS n_extra FROM order_lines GROUP BY ALL HAVING count(*) > 1
"""


def orphan_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order is missing from the snapshot, repeats kept."""
    return lines.join(orders.select("order_id"), "order_id", "left_anti")


def lines_without_order(spark: SparkSession, base: str) -> DataFrame:
    return orphan_lines(table(spark, base, "order_lines"), table(spark, base, "shop_orders"))


LINES_WITHOUT_ORDER_SQL = """
SELECT * FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
"""


# --- sales cube ---------------------------------------------------------------------

# The dimensions of the cube, with what each adds to the mask when it is totalled over.
CUBE_BITS = {"department_id": 4, "channel": 2, "order_year": 1}


def cube_groups(cells: F.Column) -> F.Column:
    """The groups of the cube that have any of ``cells``, each once."""
    def groups(mask: int) -> F.Column:
        return F.array_distinct(F.transform(cells, lambda c: F.struct(
            F.lit(mask).alias("grouping_mask"), *(F.when(F.lit(not mask & bit), c[name]).alias(name) for name, bit in CUBE_BITS.items()))))

    return F.flatten(F.array(*map(groups, range(2 * max(CUBE_BITS.values())))))


def sales_cube_of(lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue, orders and buyers by department, channel and year, with all subtotals.

    ``grouping_mask`` tells which of the three are totalled over (4, 2 and 1), so a subtotal is never confused with
    a null key. The department is the root of the product's category; a sku listed twice takes its lowest product.
    Lines are first summed per order and department. Each order and each buyer then has the few cells of the cube it
    occurs in, and is counted once for each group they belong to, so no task holds a row for every group of an order.
    """
    roots = category_tree(categories).select("category_id", F.col("root_id").alias("department_id"))
    departments = products.groupBy("sku").agg(F.min_by("category_id", "product_id").alias("category_id")) \
        .join(roots, "category_id", "left").select("sku", "department_id")
    detail = cut_lineage(
        counted_lines(lines, orders, "channel", "order_ts", "account_ref")
        .join(bounded_broadcast(cut_lineage(departments)), "sku", "left")
        .groupBy("order_id", account_key().alias("buyer"), "department_id", "channel",
                 F.year("order_ts").cast("int").alias("order_year"))
        .agg(F.sum("line_net").alias("net"))
    )
    cell = F.struct(*CUBE_BITS)

    def distinct(key: str, name: str) -> DataFrame:
        cells = detail.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(cell).alias("cells"))
        return cells.select(F.explode(cube_groups(F.col("cells"))).alias("g")).groupBy("g").agg(F.count(F.lit(1)).alias(name))

    revenue = detail.groupBy(*CUBE_BITS).agg(F.sum("net").alias("revenue")).select(F.explode(cube_groups(F.array(cell))).alias("g"), "revenue")
    parts = revenue.unionByName(distinct("order_id", "n_orders"), allowMissingColumns=True) \
        .unionByName(distinct("buyer", "n_buyers"), allowMissingColumns=True)
    return parts.groupBy("g.grouping_mask", *(f"g.{c}" for c in CUBE_BITS)).agg(
        F.sum("revenue").alias("revenue"), *(F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in ("n_orders", "n_buyers")))


def sales_cube(spark: SparkSession, base: str) -> DataFrame:
    return sales_cube_of(*(table(spark, base, n) for n in ("order_lines", "shop_orders", "products", "categories")))


SALES_CUBE_SQL = f"""
WITH {COUNTED_LINES_SQL.strip().rstrip(',')},
paths AS ({CATEGORY_PATHS_SQL}),
sku_root AS (SELECT s.sku, p.root_id FROM (SELECT sku, arg_min_null(category_id, product_id) AS category_id FROM products GROUP BY sku) s
             LEFT JOIN paths p USING (category_id)),
d AS (SELECT c.*, o.channel, s.root_id AS department_id, CAST(year(c.order_ts) AS INT) AS order_year
      FROM counted c JOIN shop_orders o USING (order_id) LEFT JOIN sku_root s USING (sku))
SELECT CAST(grouping(department_id, channel, order_year) AS INT) AS grouping_mask, department_id, channel, order_year,
       sum(line_net) AS revenue, count(DISTINCT order_id) AS n_orders, count(DISTINCT upper(trim(account_ref))) AS n_buyers
FROM d GROUP BY CUBE (department_id, channel, order_year)
"""


# --- dependencies between columns ---------------------------------------------------------------------------

def column_dependencies(lines: DataFrame, folder: str) -> DataFrame:
    """Columns of the order lines that determine others; writes each one's exceptions under ``folder/exceptions``.

    They propose dimensions: what a sku determines belongs to a table of skus.
    """
    spark = lines.sparkSession
    distinct_lines(lines).write.parquet(f"{folder}/lines")
    rows = spark.read.parquet(f"{folder}/lines")
    found = list(find_dependencies(rows))
    for dependency in found:
        exceptions_of(rows, dependency).write.mode("append").parquet(f"{folder}/exceptions")
    return spark.createDataFrame([(",".join(d.determinants), *d[1:]) for d in found],
                                 "determinants string, dependent string, n_groups long, n_repeats long, n_exceptions long")


def find_column_dependencies(spark: SparkSession, base: str) -> DataFrame:
    return column_dependencies(table(spark, base, "order_lines"), new_run_dir(spark, "column_dependencies"))
