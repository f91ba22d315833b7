"""Edge cases of the cleansing expressions, on small hand-built frames.

Names, e-mails and balances below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pyspark.sql import functions as F

from ledgerloom.functions.parse import balance_invalid, balance_value, date_invalid, parse_date
from ledgerloom.operators.cleanse import failed_rules, standardized


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_balance_formats(spark):
    cases = {
        "$1,234.50": Decimal("1234.50"), "-$12.00": Decimal("-12.00"), "1234.50": Decimal("1234.50"),
        "1234.5": Decimal("1234.50"), " 17 ": Decimal("17.00"), "1,234,567": Decimal("1234567.00"),
        "1234,50": None, "12.345": None, "1,23.00": None, "$-5": None, "abc": None,
    }
    rows = _one_col(spark, list(cases)).select("v", balance_value("v").alias("b"),
                                               balance_invalid("v").alias("bad")).collect()
    for r in rows:
        assert r.b == cases[r.v], r
        assert r.bad == (cases[r.v] is None), r


def test_balance_missing_markers_are_not_failures(spark):
    rows = _one_col(spark, [None, "", "  ", "unknown", "UNKNOWN", "n/a", "N/A"]).select(
        balance_value("v").alias("b"), balance_invalid("v").alias("bad")).collect()
    assert all(r.b is None and r.bad is False for r in rows)


def test_date_formats_first_valid_wins(spark):
    cases = {
        "2024-02-29": dt.date(2024, 2, 29), "15/03/2024": dt.date(2024, 3, 15),
        "20191126": dt.date(2019, 11, 26), " 2020-01-01 ": dt.date(2020, 1, 1),
        "2023-02-30": None, "31/04/2024": None, "2024-2-3": None, "1/2/2024": None, "2024/01/01": None,
    }
    rows = _one_col(spark, list(cases)).select("v", parse_date("v").alias("d"),
                                               date_invalid("v").alias("bad")).collect()
    for r in rows:
        assert r.d == cases[r.v], r
        assert r.bad == (cases[r.v] is None), r


def test_standardize_passes_unmapped_values_through(spark):
    codes = spark.createDataFrame(
        [(1, "segment", "retail", "RETAIL"), (2, "segment", "whsl", "WHOLESALE")],
        "map_id int, domain string, raw_value string, canonical_value string")
    df = spark.createDataFrame([(1, " Retail "), (2, "WHSL"), (3, "Ret."), (4, None), (5, "  "), (6, "N/A")],
                               "id int, segment string")
    out = {r.id: r.s for r in standardized(df, codes, "segment", "segment", "s").collect()}
    assert out == {1: "RETAIL", 2: "WHOLESALE", 3: "Ret.", 4: None, 5: None, 6: "N/A"}
    missing = {r.id: r.s for r in standardized(df, codes, "segment", "segment", "s", ("n/a",)).collect()}
    assert missing[6] is None


def test_failed_rules_keep_order_and_fail_on_null(spark):
    df = spark.createDataFrame([(1, True, None), (2, False, False), (3, None, True)], "id int, a boolean, b boolean")
    out = {r.id: r.reasons for r in df.select("id", failed_rules(
        [("first", F.col("a")), ("second", F.col("b"))]).alias("reasons")).collect()}
    assert out == {1: ["first", "second"], 2: [], 3: ["first", "second"]}
