"""Jobs without reference SQL, checked against brute force or against each other."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from ledgerloom.plans import integration, nightly, streams
from ledgerloom.session import new_run_dir, table
from ledgerloom.sources.landing import parse_records


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_writes_records_and_quarantine_that_read_back_whole(spark, tiny):
    lines = table(spark, tiny, "landing_lines")
    out = new_run_dir(spark, "test-ingest")
    got = integration.ingest_partner_lines(lines, out)
    _same(got, parse_records(lines))
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == got.where(F.col("corrupt_record").isNotNull()).count()
    assert set(quarantined.columns) == {"file_name", "line_no", "format", "payload"}


def test_file_audit_balances(spark, sf):
    audit = integration.file_audit(table(spark, sf, "landing_lines")).collect()
    for r in audit:
        assert r.n_lines == r.n_empty + r.n_header + r.n_valid + r.n_corrupt
        assert r.is_retry == ("_retry." in r.file_name)
        assert (r.original_file is None) == (not r.is_retry)


def test_integrated_sources_match_a_row_by_row_mapping(spark, tiny):
    crm, web, landing = (table(spark, tiny, n) for n in ("crm_accounts", "web_signups", "landing_lines"))
    got = sorted(map(tuple, integration.integrate_account_sources(spark, tiny).collect()), key=str)
    expected = []
    for r in crm.collect():
        expected.append(("crm", r.crm_row_id, r.account_ref, r.full_name, r.email, r.phone, r.country,
                         r.segment, r.updated_at))
    for r in web.collect():
        name = r.first_name if r.last_name is None else f"{r.first_name} {r.last_name}"
        expected.append(("web", r.signup_id, r.account_ref, name, r.email, r.phone, r.country_code, None,
                         r.created_at))
    for r in parse_records(landing).where("corrupt_record IS NULL").collect():
        day = re.search(r"\d{4}-\d{2}-\d{2}", r.file_name)
        t = dt.datetime.fromisoformat(day.group(0)) if day else None
        expected.append(("partner", r.partner_id, r.account_ref, r.full_name, r.email, None, r.country, None, t))
    assert got == sorted(expected, key=str)


def test_streamed_ingest_equals_batch_ingest(spark, tiny):
    _same(streams.stream_landing_ingest(spark, tiny), parse_records(table(spark, tiny, "landing_lines")))


def test_watermarked_windows_never_exceed_the_batch_totals(spark, tiny):
    got = streams.stream_hourly_totals_watermarked(spark, tiny)
    batch = table(spark, tiny, "shop_orders").groupBy(
        "store_id", F.date_trunc("hour", "order_ts").alias("window_start")).agg(F.count(F.lit(1)).alias("n_all"))
    joined = got.join(batch, ["store_id", "window_start"], "left")
    assert joined.where(F.col("n_all").isNull() | (F.col("n_orders") > F.col("n_all"))).count() == 0
    assert got.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0
    assert got.count() > 0


def test_nightly_chain_logs_every_step(spark, tiny):
    run = new_run_dir(spark, "test-nightly")
    log = {r.step: r for r in nightly.nightly_chain(spark, tiny, run).collect()}
    assert list(log) == ["ingest_partner_files", "load_accounts", "apply_order_changes", "refresh_summary",
                         "quality_checks"]
    assert all(r.n_rows > 0 and r.output.startswith(run) for r in log.values())
    snapshot = spark.read.parquet(log["apply_order_changes"].output)
    assert snapshot.count() == log["apply_order_changes"].n_rows


def test_nightly_refreshes_a_kept_summary_in_place(spark, tiny):
    from ledgerloom.plans.warehouse import MonthlySummary, monthly_store_summary

    lines, orders = table(spark, tiny, "order_lines"), table(spark, tiny, "shop_orders")
    kept = f"{new_run_dir(spark, 'test-kept-summary')}/summary"
    MonthlySummary(spark, kept).store(monthly_store_summary(lines, orders))
    run = new_run_dir(spark, "test-nightly")
    log = {r.step: r for r in nightly.nightly_chain(spark, tiny, run, summary_path=kept).collect()}
    assert log["refresh_summary"].output == kept and log["refresh_summary"].n_flagged > 0
    snapshot = spark.read.parquet(log["apply_order_changes"].output)
    expected = monthly_store_summary(lines, snapshot)
    got = MonthlySummary(spark, kept).read()
    _same(got, expected.select(*got.columns))
