"""Spellings in use against a code map. The codes are made up for the test."""

from __future__ import annotations

from collections import Counter

from ledgerloom.plans import integration
from ledgerloom.session import table


def test_every_state_of_a_spelling(spark):
    codes = spark.createDataFrame(
        [("a", "x", "X"), ("a", "y", "Y"), ("a", "twice", "T"), ("a", "twice", "T"), ("a", "two", "1"), ("a", "two", "2"), ("b", "x", "X")],
        "domain string, raw_value string, canonical_value string")
    first = spark.createDataFrame([(" X ",), ("x",), (None,), ("  ",), ("new",), ("TWICE",)], "v string")
    second = spark.createDataFrame([("x",)], "w string")
    found = {(r.domain, r.raw_key): tuple(r)[2:] for r in integration.code_usage(codes, {"a": [first, second]}).collect()}
    assert found == {
        ("a", "x"): (3, 1, 1, "mapped"), ("a", "y"): (0, 1, 1, "unused"), ("a", "twice"): (1, 2, 1, "repeated"),
        ("a", "two"): (0, 2, 2, "repeated"), ("a", "new"): (1, 0, 0, "unmapped"), ("b", "x"): (0, 1, 1, "unused"),
    }


def test_status_counts_equal_plain_counting(spark, tiny):
    used = [r.status for name in ("shop_orders", "order_changes") for r in table(spark, tiny, name).select("status").collect()]
    expected = Counter(s.strip().lower() for s in used if s and s.strip())
    found = integration.code_map_coverage(spark, tiny).where("domain = 'order_status' and n_rows > 0").collect()
    assert {r.raw_key: r.n_rows for r in found} == expected
