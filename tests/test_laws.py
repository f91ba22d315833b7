"""Laws: normalization round trips, idempotent de-duplication, partitioning independence."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.plans import accounts, catalog, revenue
from ledgerloom.plans.lines import LINE_COLUMNS
from ledgerloom.session import new_run_dir, table


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_joined_to_dimension_restores_single_variant_lines(spark, sf):
    lines = table(spark, sf, "order_lines")
    fact, dim = catalog.split_dimension(lines, new_run_dir(spark, "test-split"))
    assert "item_desc" not in fact.columns
    single = dim.where("n_variants = 1")
    restored = fact.join(single.select("sku", "item_desc"), "sku").select(*LINE_COLUMNS)
    original = lines.distinct().join(single.select("sku"), "sku", "left_semi").select(*LINE_COLUMNS)
    _same(restored, original)
    assert dim.agg(F.sum("n_lines")).first()[0] == lines.distinct().count()


def test_deduplication_is_idempotent(spark, sf):
    crm = table(spark, sf, "crm_accounts")
    once = accounts.exact_distinct(crm)
    _same(accounts.exact_distinct(once), once)
    latest = accounts.latest_revisions(crm).select("account_key", "crm_row_id")
    again = accounts.latest_revisions(once).select("account_key", "crm_row_id")
    _same(latest, again)


def test_repartitioning_the_inputs_changes_nothing(spark, sf):
    lines, orders, stores = (table(spark, sf, n) for n in ("order_lines", "shop_orders", "stores"))
    a = revenue.region_month_revenue(lines, orders, stores)
    b = revenue.region_month_revenue(lines.repartition(13), orders.repartition(3, "store_id"), stores.coalesce(1))
    rows_a = sorted((r.region_name or "", r.order_month, r.n_orders, round(r.revenue, 6), r.region_rank) for r in a.collect())
    rows_b = sorted((r.region_name or "", r.order_month, r.n_orders, round(r.revenue, 6), r.region_rank) for r in b.collect())
    assert rows_a == rows_b
