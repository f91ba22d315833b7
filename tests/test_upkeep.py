"""Archiving, updating a copy, layouts for lookups, and the search for dependencies between columns."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from ledgerloom.plans import lookups, upkeep
from ledgerloom.session import new_run_dir, table


def test_a_bad_cutoff_writes_nothing(spark, tiny):
    orders, lines = table(spark, tiny, "shop_orders"), table(spark, tiny, "order_lines")
    for cutoff in (None, dt.datetime(2030, 1, 1)):
        folder = new_run_dir(spark, "archive-test")
        with pytest.raises(PySparkException, match="is not up to the latest order"):
            upkeep.archive_orders(orders, lines, folder, cutoff)
        with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
            spark.read.parquet(f"{folder}/archived_orders")


def test_archiving_what_was_kept_moves_nothing(spark, tiny):
    folder, again = (new_run_dir(spark, "archive-test") for _ in range(2))
    first = upkeep.archive_orders(table(spark, tiny, "shop_orders"), table(spark, tiny, "order_lines"), folder, upkeep.ARCHIVE_BEFORE)
    kept = [spark.read.parquet(f"{folder}/kept_{n}") for n in ("orders", "lines")]
    second = upkeep.archive_orders(*kept, again, upkeep.ARCHIVE_BEFORE)
    assert first.where("is_archived").count() > 0 and second.where("is_archived").isEmpty()
    assert second.exceptAll(first.where("NOT is_archived")).isEmpty()


def test_an_updated_copy_equals_its_source(spark):
    schema = "k long, a string, b double"
    source = spark.createDataFrame([(i, f"v{i}", None if i % 3 else float(i)) for i in range(3000)], schema)
    copy = source.where("k NOT IN (5, 6)").withColumn("b", F.when(F.col("k") == 9, None).when(F.col("k") == 10, 1.0).otherwise(F.col("b")))
    copy = copy.unionByName(spark.createDataFrame([(9999, None, None)], schema))
    path = f"{new_run_dir(spark, 'copy-test')}/copy"
    found = {r.k: r.action for r in upkeep.sync_copy(source, copy, "k", path).collect()}
    assert found == {5: "insert", 6: "insert", 9: "update", 10: "update", 9999: "delete"}
    updated = spark.read.parquet(path)
    assert updated.exceptAll(source).isEmpty() and source.exceptAll(updated).isEmpty()
    assert upkeep.differing_rows(source, updated, "k").isEmpty()


def rows_scanned(found) -> int:
    """Rows of the row groups that a query on one stored table did not skip."""
    found.collect()
    return found._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_lookups_on_either_column_skip_most_rows(spark, sf):
    orders = table(spark, sf, "shop_orders")
    stored, n = lookups.store_orders_two_ways(orders, f"{new_run_dir(spark, 'layout-test')}/orders"), orders.count()
    assert stored.count() == n
    for condition in (F.col("account_ref") == lookups.LOOKUP_ACCOUNT, lookups.in_period(*lookups.LOOKUP_PERIOD)):
        assert 0 < stored.where(condition).count() <= rows_scanned(stored.where(condition)) < n / 3


def test_a_lookup_by_order_skips_most_changes(spark, sf):
    changes, path = table(spark, sf, "order_changes"), f"{new_run_dir(spark, 'changes-test')}/changes"
    found = lookups.change_history(changes, path)
    number = found.first().order_id
    assert rows_scanned(found) < changes.count() / 3
    assert found.count() == changes.where(F.col("order_id") == number).count()
    assert lookups.change_history(changes, f"{path}-2", order_id=-5).count() == 0


def all_dependencies(rows, columns):
    found, holding = set(), {c: [] for c in columns}
    for size in range(3):
        for by in combinations(columns, size):
            for dependent in set(columns) - set(by):
                groups = {}
                for row in rows:
                    values = groups.setdefault(tuple(row[c] for c in by), {})
                    values[row[dependent]] = values.get(row[dependent], 0) + 1
                repeats = len(rows) - len(groups)
                exceptions = len(rows) - sum(max(v.values()) for v in groups.values())
                if repeats and 20 * exceptions <= repeats and not any(k <= set(by) for k in holding[dependent]):
                    holding[dependent].append(set(by))
                    if size:
                        found.add((by, dependent, len(groups), repeats, exceptions))
    return found
