"""Laws of the sales star schema."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import mart
from ledgerloom.session import new_run_dir, table

SOURCES = ("order_lines", "shop_orders", "crm_accounts", "products", "stores")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loaded(spark, data_root, request):
    base, folder = os.path.join(data_root, request.param), new_run_dir(spark, "mart-test")
    tables = [table(spark, base, n) for n in SOURCES]
    return tables, mart.sales_mart(*tables, folder), folder


def test_dimensions_neither_drop_nor_multiply_facts(spark, loaded):
    _, facts, folder = loaded
    joined = facts
    for name, key in (("accounts", "account_version_key"), ("products", "product_key"), ("stores", "store_key")):
        joined = joined.join(spark.read.parquet(f"{folder}/{name}").select(key), key)
    assert joined.count() == facts.count() > 0
    assert all(facts.where(F.col(k) == mart.UNKNOWN).count() for k in ("account_version_key", "product_key"))


def test_facts_and_lines_left_out_account_for_every_line(spark, loaded):
    (lines, *_), facts, folder = loaded
    left_out = spark.read.parquet(f"{folder}/left_out")
    assert facts.count() + left_out.agg(F.sum("n_rows")).first()[0] == lines.count()
    assert {r.reason for r in left_out.select("reason").distinct().collect()} == {"void", "no_price", "no_order", "repeated"}


def test_a_rerun_gives_the_same_facts(spark, loaded):
    tables, facts, _ = loaded
    again = mart.sales_mart(*tables, new_run_dir(spark, "mart-test"))
    assert facts.exceptAll(again).isEmpty() and again.exceptAll(facts).isEmpty()


def test_missing_and_repeated_keys_fail(spark):
    facts = spark.createDataFrame([(1,), (2,)], "product_key long")
    for members, problem in (([1], "missing"), ([1, 2, 2], "repeated")):
        with pytest.raises(ValueError, match=f"product_key {problem} in its dimension: 2"):
            mart.check_keys(facts, spark.createDataFrame([(m,) for m in members], "product_key long"), "product_key")
