"""The sales cube counts each order and buyer once in each group, also with null keys."""

from __future__ import annotations

import datetime as dt

from ledgerloom.plans.catalog import sales_cube_of


def test_cube_counts_each_key_once_without_a_row_for_each_group(spark):
    lines = spark.createDataFrame(
        [(1, 1, "a", 10.0), (1, 2, "b", 5.0), (2, 1, "a", 1.0), (3, 1, "none", 2.0), (4, 1, "a", 4.0)], "order_id long, line_no int, sku string, unit_price double",
    ).selectExpr("*", "'x' as item_desc", "1 as qty", "null as discount_pct", "0.0 as tax_rate", "'ok' as line_status")
    day = dt.datetime(2024, 5, 1)
    orders = spark.createDataFrame([(1, "web", "k", day), (2, "web", " K", day), (3, None, None, day), (4, "app", "K", dt.datetime(2025, 1, 1))],
                                   "order_id long, channel string, account_ref string, order_ts timestamp_ntz")
    products = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "product_id long, sku string, category_id int")
    categories = spark.createDataFrame([(1, None, "A"), (2, None, "B")], "category_id int, parent_id int, category_name string")
    cube = sales_cube_of(lines, orders, products, categories)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in cube.collect()}
    assert found[7, None, None, None] == (22.0, 4, 1)
    assert found[3, 1, None, None] == (15.0, 3, 1)
    assert found[5, None, "web", None] == (16.0, 2, 1)
    assert found[5, None, None, None] == found[0, None, None, 2024] == (2.0, 1, 0)
    assert found[6, None, None, 2025] == (4.0, 1, 1)
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
