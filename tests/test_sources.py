"""Declared-schema extraction and category tree expansion."""

from __future__ import annotations

import pytest

from ledgerloom.plans.catalog import category_tree
from ledgerloom.session import new_run_dir
from ledgerloom.sources.tables import SchemaMismatch, declared, extract_typed, read_declared


def test_extract_reads_every_row_unchanged(spark, tiny):
    df = extract_typed(spark, tiny, "shop_orders")
    assert df.schema == declared("shop_orders")
    assert df.count() == spark.read.parquet(f"{tiny}/shop_orders.parquet").count()


def test_missing_or_mistyped_column_fails(spark):
    base = new_run_dir(spark, "test-schema")
    spark.createDataFrame([(1, "x")], "order_id bigint, account_ref string").write.parquet(f"{base}/missing")
    spark.createDataFrame([("1",)], "order_id string").write.parquet(f"{base}/mistyped")
    schema = declared("shop_orders")
    with pytest.raises(SchemaMismatch, match="missing column store_id"):
        read_declared(spark, f"{base}/missing", schema)
    with pytest.raises(SchemaMismatch, match="order_id is string"):
        read_declared(spark, f"{base}/mistyped", schema)


def test_tree_skips_orphans_and_cycles(spark):
    # Two roots, a chain, an orphan (parent 99) and a two-node cycle with a child below it.
    rows = [(1, None, "A"), (2, None, "B"), (3, 1, "C"), (4, 3, "D"), (5, 99, "orphan"),
            (6, 7, "cyc1"), (7, 6, "cyc2"), (8, 6, "below cycle")]
    cats = spark.createDataFrame(rows, "category_id int, parent_id int, category_name string")
    out = {r.category_id: (r.root_id, r.depth, r.path) for r in category_tree(cats).collect()}
    assert out == {1: (1, 0, "A"), 2: (2, 0, "B"), 3: (1, 1, "A > C"), 4: (1, 2, "A > C > D")}
