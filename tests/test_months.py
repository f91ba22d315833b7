"""The month-end close over several runs, and buyer sketches against exact counts."""

from __future__ import annotations

import datetime as dt

from ledgerloom.plans import months
from ledgerloom.session import new_run_dir, table

SCHEMA = "store_id int, order_ts timestamp_ntz, loaded_at timestamp_ntz, total_amount double"


def day(month: int, number: int) -> dt.datetime:
    return dt.datetime(2024, month, number)


def figures(report):
    return {(r.order_month.month, r.store_id): (r.n_closed, r.closed_amount, r.n_late, r.late_amount) for r in report.collect()}


def test_later_arrivals_only_add_adjustments(spark):
    folder = new_run_dir(spark, "close-test")
    first = [(1, day(1, 5), day(1, 5), 10.0), (1, day(1, 31), day(2, 3), None), (1, day(1, 31), day(2, 4), 5.0), (1, day(2, 2), day(2, 5), 7.0)]
    january = (2, 10.0, 1, 5.0)
    assert figures(months.close_figures(spark.createDataFrame(first, SCHEMA), folder)) == {(1, 1): january, (2, 1): (1, 7.0, 0, 0.0)}
    # February was still open, so its new orders count; January's figures are frozen even for rows dated before the close
    later = [*first, (1, day(1, 9), day(1, 10), 100.0), (2, day(1, 9), day(3, 1), 1.0), (1, day(2, 9), day(2, 10), 3.0), (1, day(2, 9), day(3, 9), 4.0)]
    expected = {(1, 1): (2, 10.0, 2, 105.0), (1, 2): (0, 0.0, 1, 1.0), (2, 1): (2, 10.0, 1, 4.0)}
    frame = spark.createDataFrame(later, SCHEMA)
    assert figures(months.close_figures(frame, folder)) == expected
    assert figures(months.close_figures(frame, folder)) == expected
    closed = months.stored_or_none(spark, f"{folder}/closed").collect()
    assert sorted((r.order_month.month, r.store_id, r.n_closed, r.closed_amount) for r in closed) == [(1, 1, 2, 10.0), (2, 1, 2, 10.0)]


def test_the_close_takes_other_periods_and_no_orders(spark):
    orders = spark.createDataFrame([(1, day(1, 5), day(2, 4), 10.0)], SCHEMA)
    assert figures(months.close_figures(orders, new_run_dir(spark, "close-test"), days=10)) == {(1, 1): (1, 10.0, 0, 0.0)}
    assert months.close_figures(orders.limit(0), new_run_dir(spark, "close-test")).count() == 0


def test_merged_sketches_are_close_to_exact_counts(spark, sf):
    orders = table(spark, sf, "shop_orders")
    orders.createOrReplaceTempView("orders_to_count")
    exact = {(r.q, r.store_id): (r.n, r.buyers) for r in spark.sql("""
        SELECT trunc(order_ts, 'quarter') AS q, store_id, count(*) AS n, count(DISTINCT upper(trim(account_ref))) AS buyers
        FROM orders_to_count GROUP BY GROUPING SETS ((trunc(order_ts, 'quarter'), store_id), (trunc(order_ts, 'quarter')))""").collect()}
    found = {(r.quarter_start, r.store_id): (r.n_orders, r.n_buyers_approx) for r in months.quarterly_buyers_from_summary(spark, sf).collect()}
    assert found.keys() == exact.keys()
    for key, (n, buyers) in exact.items():
        assert found[key][0] == n and abs(found[key][1] - buyers) <= max(2, buyers // 10)


def test_only_the_stored_summary_is_read_for_the_quarters(spark, sf):
    plan = months.quarterly_buyers_from_summary(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "summary" in plan and "shop_orders" not in plan
