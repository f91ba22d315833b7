"""Sign-up campaigns and the orders that followed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.keys import account_key_or_null, email_key
from ledgerloom.operators.joins import join_per_key
from ledgerloom.operators.sequence import keyed_positions, keyed_running
from ledgerloom.plans.accounts import LATEST_ACCOUNT_REVISION_SQL, SIGNUP_ATTRIBUTES_SQL, attributes_of, latest_revisions
from ledgerloom.session import table

CAMPAIGN = ["utm_source", "utm_campaign"]


def signups_with_account(signups: DataFrame, crm: DataFrame) -> DataFrame:
    """Each sign-up with its campaign and account: its own reference, else the only CRM account with its e-mail."""
    owners = (latest_revisions(crm).select(email_key().alias("email_key"), account_key_or_null("account_key").alias("owner"))
              .where("email_key is not null").groupBy("email_key")
              .agg(F.min("owner").alias("owner"), F.count("*").alias("n_accounts")).where("n_accounts = 1").drop("n_accounts"))
    found = attributes_of(signups, "account_ref", "email", "created_at").withColumn("email_key", email_key())
    return join_per_key(found, owners, "email_key", "left").select(
        "signup_id", "created_at", *CAMPAIGN, F.coalesce(account_key_or_null(), "owner").alias("account_key"))


def credited_orders(signups: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order with the latest sign-up of its account up to the order's time as ``signup``, null without one.

    Sign-ups and orders of an account form one sequence in time, split by range, in which a running maximum carries the
    last sign-up along. So no order is paired with every sign-up of its account. Orders without an account are left out.
    """
    carried = F.struct("created_at", "signup_id", *CAMPAIGN)
    came = signups.where("account_key is not null").select(
        "account_key", F.col("created_at").alias("at"), F.lit(0).alias("kind"), F.col("signup_id").alias("id"),
        carried.alias("last"), F.lit(None).cast("double").alias("total_amount"))
    bought = orders.select(account_key_or_null().alias("account_key"), F.col("order_ts").alias("at"), F.lit(1).alias("kind"),
                           F.col("order_id").alias("id"), F.lit(None).cast(came.schema["last"].dataType).alias("last"), "total_amount")
    placed = keyed_positions(came.unionByName(bought.where("account_key is not null")), "account_key", [F.col("at"), F.col("kind"), F.col("id")])
    return keyed_running(placed, "account_key", {"signup": ("max", F.col("last"))}).where("kind = 1").select("account_key", "total_amount", "signup")


def revenue_by_campaign(signups: DataFrame, crm: DataFrame, orders: DataFrame) -> DataFrame:
    """Sign-ups, orders, buyers and revenue of each campaign, and one row for all orders that no sign-up preceded.

    Every order counts once, so the campaigns' orders add up to all orders. Sign-ups and orders are stacked and added up
    together, which keeps campaigns without orders and needs no join on nullable campaign names.
    """
    known = signups_with_account(signups, crm)
    guests = orders.where(account_key_or_null().isNull()).select(
        F.lit(False).alias("is_credited"), *[F.lit(None).cast("string").alias(c) for c in CAMPAIGN],
        F.lit(0).alias("came"), F.lit(1).alias("bought"), F.lit(None).cast("string").alias("account_key"), "total_amount")
    bought = credited_orders(known, orders).select(
        F.col("signup").isNotNull().alias("is_credited"), *[F.col(f"signup.{c}").alias(c) for c in CAMPAIGN],
        F.lit(0).alias("came"), F.lit(1).alias("bought"), "account_key", "total_amount")
    came = known.select(F.lit(True).alias("is_credited"), *CAMPAIGN, F.lit(1).alias("came"), F.lit(0).alias("bought"),
                        F.lit(None).cast("string").alias("account_key"), F.lit(None).cast("double").alias("total_amount"))
    # first one row for each buyer, so that buyers are counted without hashing all orders again
    buyers = came.unionByName(bought).unionByName(guests).groupBy("is_credited", *CAMPAIGN, "account_key").agg(
        F.sum("came").alias("came"), F.sum("bought").alias("bought"), F.sum("total_amount").alias("amount"))
    return buyers.groupBy("is_credited", *CAMPAIGN).agg(
        F.sum("came").alias("n_signups"), F.sum("bought").alias("n_orders"), F.count("account_key").alias("n_buyers"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))


def campaign_revenue(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_campaign(*(table(spark, base, name) for name in ("web_signups", "crm_accounts", "shop_orders")))


CAMPAIGN_REVENUE_SQL = f"""
WITH l AS ({LATEST_ACCOUNT_REVISION_SQL.strip()}), a AS ({SIGNUP_ATTRIBUTES_SQL.strip()}),
e AS (SELECT lower(trim(email)) AS e, min(nullif(account_key, '')) AS owner FROM l WHERE trim(email) <> '' GROUP BY 1 HAVING count(*) = 1),
s AS (SELECT signup_id, created_at, utm_source, utm_campaign, coalesce(nullif(upper(trim(account_ref)), ''), owner) AS k
      FROM web_signups w JOIN a USING (signup_id) LEFT JOIN e ON e.e = lower(trim(w.email))),
o AS (SELECT order_id, nullif(upper(trim(account_ref)), '') AS k, order_ts, total_amount FROM shop_orders),
c AS (SELECT o.order_id, s.signup_id, s.utm_source, s.utm_campaign FROM o JOIN s ON s.k = o.k AND s.created_at <= o.order_ts
      QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY s.created_at DESC, s.signup_id DESC) = 1),
u AS (SELECT true AS is_credited, utm_source, utm_campaign, 1 AS came, 0 AS bought, NULL AS k, NULL AS total_amount FROM s
      UNION ALL SELECT c.signup_id IS NOT NULL, c.utm_source, c.utm_campaign, 0, 1, o.k, o.total_amount FROM o LEFT JOIN c USING (order_id))
SELECT is_credited, utm_source, utm_campaign, CAST(sum(came) AS BIGINT) AS n_signups, CAST(sum(bought) AS BIGINT) AS n_orders,
  count(DISTINCT k) AS n_buyers, coalesce(sum(total_amount), 0) AS revenue
FROM u GROUP BY ALL
"""
