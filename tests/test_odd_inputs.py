"""Inputs that are rare but valid: long fields, near-JSON, repeated ids, huge amounts, uneven files, other time zones."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.dates import instant_to_ntz, micros_between, ntz_to_instant
from ledgerloom.operators.cleanse import code_lookup
from ledgerloom.plans import integration, orders
from ledgerloom.session import new_run_dir
from ledgerloom.sources.landing import CSV_HEADER, parse_records
from ledgerloom.sources.tables import SchemaMismatch, declared, read_declared
from ledgerloom.streaming import jobs


def _lines(spark, name, payloads):
    return spark.createDataFrame([(name, i + 1, p) for i, p in enumerate(payloads)], "file_name string, line_no int, payload string")


def test_long_quoted_fields_parse(spark):
    name = 'a""b' * 5000 + "x" * 100_000  # made up
    got = parse_records(_lines(spark, "p_2024-01-01.csv", [f'1,,"{name}",a@example.com,DE,1.5,2024-01-01'])).first()
    assert got.corrupt_record is None and got.full_name == name.replace('""', '"')


def test_near_valid_lines_are_corrupt(spark):
    # deliberately malformed lines, made up for the test
    bad_json = ['{"partner_id":1} trailing', '{"partner_id":1}{"partner_id":2}', "{'partner_id':1}", '{"balance":"NaN"}', '{"balance":"1.5"}']
    bad_csv = ["1,,n,e,DE,12.5d,2024-01-01", "1,,n,e,DE,NaN,2024-01-01"]
    rows = parse_records(_lines(spark, "p.jsonl", bad_json)).collect() + parse_records(_lines(spark, "p.csv", bad_csv)).collect()
    assert [r.corrupt_record for r in rows] == bad_json + bad_csv
    good = parse_records(_lines(spark, "p.jsonl", ['{"partner_id":1,"balance":-1.5e2}'])).first()
    assert (good.partner_id, good.balance, good.corrupt_record) == (1, -150.0, None)


def test_account_master_balances_with_repeated_and_missing_partner_ids(spark):
    day = "7,,Ann,ann@example.com,DE,1.5,2024-01-01"  # made up
    lines = _lines(spark, "p_2024-01-01.csv", [CSV_HEADER, day, ",,Ann,ann@example.com,DE,1.5,2024-01-01"]) \
        .union(_lines(spark, "p_2024-01-02.csv", [CSV_HEADER, day]))
    empty = [spark.createDataFrame([], declared(n)) for n in ("crm_accounts", "web_signups")]
    out = new_run_dir(spark, "test-master")
    audit = {r.source: r for r in integration.account_master(*empty, lines, out).collect()}
    assert tuple(audit["partner"])[1:] == (3, 1, 0, 2)
    survivor = spark.read.parquet(f"{out}/master").first()
    assert survivor.record_time == dt.datetime(2024, 1, 2) and survivor.source_id == 7


def test_trailing_sums_stay_exact(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "A", day, 1e12), (2, "A", day + dt.timedelta(40), 19.99), (3, "B", day, math.nan), (4, "B", day + dt.timedelta(1), 1.0),
            (5, "B", day + dt.timedelta(40), 2.5)]
    df = spark.createDataFrame(rows, "order_id long, account_ref string, order_ts timestamp_ntz, total_amount double")
    got = {r.order_id: r.trailing_30d for r in orders.trailing_spend(df).collect()}
    assert (got[1], got[2], got[5]) == (1e12, 19.99, 2.5)
    assert math.isnan(got[3]) and math.isnan(got[4])


def test_a_file_without_a_declared_column_fails(spark):
    path = new_run_dir(spark, "test-schema")
    spark.range(3).selectExpr("id", "id AS b").write.parquet(path)
    spark.range(3).write.mode("append").parquet(path)
    schema = spark.range(1).selectExpr("id", "id AS b").schema
    for _ in range(3):
        with pytest.raises(SchemaMismatch, match="missing column b"):
            read_declared(spark, path, schema)


def test_time_differences_ignore_the_session_zone(spark):
    # clocks in New York skip from 02:00 to 03:00 that night
    df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00' AS a, TIMESTAMP_NTZ'2024-03-10 03:30:00.000001' AS b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got = df.select(micros_between("a", "b").alias("up"), micros_between("b", "a").alias("down"),
                            (instant_to_ntz(ntz_to_instant("a")) == F.col("a")).alias("same")).first()
            assert tuple(got) == (3_600_000_001, -3_600_000_001, True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_spelling_with_two_codes_fails(spark):
    codes = spark.createDataFrame([("country", "de", "DE"), ("country", "de", "DE"), ("country", "fr", "FR")],
                                  "domain string, raw_value string, canonical_value string")
    assert code_lookup(codes, "country").count() == 2
    with pytest.raises(ValueError, match="several codes for 'de'"):
        code_lookup(codes.union(spark.createDataFrame([("country", "de", "DK")], codes.schema)), "country")


def test_changes_reach_the_sink_once_after_a_long_stop(spark):
    start = dt.datetime(2024, 1, 1)

    def land(folder, rows):
        rows = [(c, c, c, "U", "paid", 1.0, start + dt.timedelta(minutes=m), start + dt.timedelta(minutes=m)) for c, m in rows]
        spark.createDataFrame(rows, declared("order_changes")).coalesce(1).write.mode("append").parquet(folder)

    run = new_run_dir(spark, "test-dedup-stop")
    landing, arguments = f"{run}/landing", (f"{run}/checkpoint", f"{run}/out")
    land(landing, [(1, 0), (2, 5)])
    jobs.start_change_dedup(spark, landing, *arguments)
    for more in ([(3, 485)], [(3, 485), (4, 500)], [(4, 500), (5, 505)]):
        land(landing, more)
        jobs.start_change_dedup(spark, landing, *arguments)
    assert sorted(r.change_id for r in spark.read.parquet(f"{run}/out").collect()) == [1, 2, 3, 4, 5]
