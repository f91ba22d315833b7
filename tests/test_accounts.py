"""Laws of the account jobs: cleansing, de-duplication, quarantine, versions, master load."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.plans import accounts, integration
from ledgerloom.session import new_run_dir, table


def test_contact_groups_ignore_case_spacing_and_control_chars(spark):
    # Made-up CRM rows: one contact written three ways, and two null e-mails.
    rows = [
        (1, "AC-0000000001", 1, "Ada  Lovelace", "ada@example.test"),
        (2, "AC-0000000001", 2, "ADA\tLOVELACE", " ADA@example.test"),
        (3, "AC-0000000001", 3, "ada\u0007 lovelace ", "ada@example.test"),
        (4, "AC-0000000002", 1, "Bob", None),
        (5, "AC-0000000003", 1, "bob", None),
        (5, "AC-0000000003", 1, "bob", None),
    ]
    crm = spark.createDataFrame(rows, "crm_row_id bigint, account_ref string, revision int, full_name string, email string")
    out = {r.crm_row_id: (r.group_id, r.group_size) for r in accounts.contact_groups(crm).collect()}
    assert out == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2)}


def test_latest_revision_total_order(spark):
    from datetime import datetime
    rows = [
        (10, "ac-0000000001 ", 2, None, "old", None), (11, "AC-0000000001", 2, datetime(2024, 1, 1), "new", None),
        (12, "AC-0000000001", 1, datetime(2025, 1, 1), "older revision", None),
        (20, "AC-0000000002", 1, datetime(2024, 1, 1), "a", None), (21, "AC-0000000002", 1, datetime(2024, 1, 1), "b", None),
    ]
    crm = spark.createDataFrame(
        rows, "crm_row_id bigint, account_ref string, revision int, updated_at timestamp_ntz, full_name string, email string")
    crm = crm.withColumn("segment", F.lit(None).cast("string")).withColumn("country", F.lit(None).cast("string"))
    out = {r.account_key: (r.crm_row_id, r.n_rows) for r in accounts.latest_revisions(crm).collect()}
    assert out == {"AC-0000000001": (11, 3), "AC-0000000002": (21, 2)}


def test_quarantine_partitions_the_input(spark, sf):
    crm, codes = table(spark, sf, "crm_accounts"), table(spark, sf, "code_map")
    out = accounts.quarantine(crm, codes, new_run_dir(spark, "test-quarantine"))
    n_ids = crm.select("crm_row_id").distinct().count()
    assert out.count() == n_ids == out.select("crm_row_id").distinct().count()
    bad = out.where("NOT is_valid")
    assert bad.where(F.size("reasons") == 0).count() == 0
    assert out.where("is_valid").where(F.size("reasons") > 0).count() == 0


def test_history_versions_are_contiguous(spark, sf):
    h = accounts.history_scd2(table(spark, sf, "crm_accounts"))
    per = h.groupBy("account_key").agg(
        F.count(F.lit(1)).alias("n"), F.max("version_no").alias("mx"), F.count_if("is_current").alias("cur"))
    assert per.where("n != mx OR cur != 1").count() == 0
    assert h.where("is_current AND valid_to IS NOT NULL").count() == 0


def test_account_master_balances_and_reruns_identically(spark, sf):
    crm, web, landing = (table(spark, sf, n) for n in ("crm_accounts", "web_signups", "landing_lines"))
    d1, d2 = new_run_dir(spark, "test-master"), new_run_dir(spark, "test-master")
    a1 = integration.account_master(crm, web, landing, d1)
    a2 = integration.account_master(crm, web, landing, d2)
    for r in a1.collect():
        assert r.rows_in == r.loaded + r.rejected + r.duplicates
    assert sorted(a1.collect()) == sorted(a2.collect())
    m1, m2 = spark.read.parquet(f"{d1}/master"), spark.read.parquet(f"{d2}/master")
    assert m1.count() == m1.select("email_key").distinct().count()
    assert m1.exceptAll(m2).count() == 0 and m2.exceptAll(m1).count() == 0
