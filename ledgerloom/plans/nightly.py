"""The nightly chain: ingest partner files, load accounts, apply order changes,
refresh the monthly summary and run the quality checks.

Each step writes under one fresh run folder and the next step reads what the
previous one wrote, so a failed night can be rerun from its inputs. The
result is a run log with one row per step: what it wrote and how many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start
from ledgerloom.plans.accounts import account_rule_counts
from ledgerloom.plans.changes import order_rule_counts, write_new_snapshot
from ledgerloom.plans.integration import account_master, ingest_partner_lines
from ledgerloom.plans.warehouse import MonthlySummary, monthly_store_summary
from ledgerloom.session import new_run_dir
from ledgerloom.sources.tables import extract_typed

RUN_LOG_SCHEMA = "step STRING, output STRING, n_rows BIGINT, n_flagged BIGINT"


def changed_months(before: DataFrame, after: DataFrame, changes: DataFrame) -> list:
    """Order months touched by the changes, before or after they were applied.

    One value per month is brought back, so the list is bounded by the calendar.
    """
    ids = changes.select("order_id").distinct()
    touched = (
        before.join(ids, "order_id", "left_semi").select(month_start("order_ts").alias("m"))
        .unionByName(after.join(ids, "order_id", "left_semi").select(month_start("order_ts").alias("m")))
        .where(F.col("m").isNotNull()).distinct()
    )
    return sorted(r.m for r in touched.collect())


def nightly_chain(spark: SparkSession, base: str, run_dir: str, summary_path: str | None = None) -> DataFrame:
    """Run the nightly steps over the tables in ``base``; outputs go below ``run_dir``.

    With ``summary_path`` (a monthly summary kept across nights), only the
    months touched by the night's changes are refreshed in place; without it
    the summary is written whole below ``run_dir``.
    """
    t = {n: extract_typed(spark, base, n) for n in (
        "landing_lines", "crm_accounts", "web_signups", "shop_orders", "order_changes",
        "order_lines", "stores", "products", "code_map")}
    log = []

    ingested = ingest_partner_lines(t["landing_lines"], f"{run_dir}/partner")
    counts = ingested.agg(F.count(F.lit(1)).alias("n"), F.count("corrupt_record").alias("bad")).first()
    log.append(("ingest_partner_files", f"{run_dir}/partner", counts.n, counts.bad))

    audit = account_master(t["crm_accounts"], t["web_signups"], t["landing_lines"], f"{run_dir}/accounts")
    a = audit.agg(F.sum("loaded").alias("loaded"), F.sum("rejected").alias("rejected")).first()
    log.append(("load_accounts", f"{run_dir}/accounts/master", a.loaded, a.rejected))

    snapshot = write_new_snapshot(t["shop_orders"], t["order_changes"], f"{run_dir}/orders")
    n_changed = snapshot.agg(F.count(F.lit(1)).alias("n"), F.count("last_seq").alias("changed")).first()
    log.append(("apply_order_changes", f"{run_dir}/orders", n_changed.n, n_changed.changed))

    if summary_path is None:
        summary = MonthlySummary(spark, f"{run_dir}/summary")
        summary.store(monthly_store_summary(t["order_lines"], snapshot))
        refreshed = 0
    else:
        summary = MonthlySummary(spark, summary_path)
        months = changed_months(t["shop_orders"], snapshot, t["order_changes"])
        summary.refresh(t["order_lines"], snapshot, months)
        refreshed = len(months)
    log.append(("refresh_summary", summary.path, summary.read().count(), refreshed))

    checks = order_rule_counts(t["shop_orders"], t["order_lines"], t["stores"], t["products"]).unionByName(
        account_rule_counts(t["crm_accounts"], t["code_map"]))
    checks.write.mode("overwrite").parquet(f"{run_dir}/quality")
    q = spark.read.parquet(f"{run_dir}/quality").agg(
        F.count(F.lit(1)).alias("rules"), F.count_if(F.col("n_failed") > 0).alias("failing")).first()
    log.append(("quality_checks", f"{run_dir}/quality", q.rules, q.failing))

    return spark.createDataFrame(log, RUN_LOG_SCHEMA)


def nightly_refresh(spark: SparkSession, base: str) -> DataFrame:
    return nightly_chain(spark, base, new_run_dir(spark, "nightly"))
