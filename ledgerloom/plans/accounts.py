"""Account jobs over the CRM export, web sign-ups and orders.

CRM rows can be delivered twice (same ``crm_row_id``, identical content), so
most jobs first keep one row per ``crm_row_id``. Per-account results use
aggregations over ordered structs, which combine partially on every task; the
few windows (version history, sign-up bursts) are partitioned by account or
e-mail, whose groups are revision histories, not order volumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import micros_between
from ledgerloom.functions.keys import account_key, email_key
from ledgerloom.functions.parse import balance_invalid, date_invalid, is_json_object
from ledgerloom.functions.text import clean_text
from ledgerloom.operators.cleanse import (
    ACCOUNT_REF_PATTERN,
    cleaned_names,
    coerced_fields,
    email_shape_ok,
    failed_rules,
    first_of_each_id,
    is_known_code,
    standardized,
)
from ledgerloom.operators.dedup import duplicate_groups, latest_per_key
from ledgerloom.operators.joins import join_per_key
from ledgerloom.operators.quality import profile_columns, rule_counts
from ledgerloom.operators.sequence import keyed_positions, keyed_running, keyed_running_sums, with_neighbours
from ledgerloom.plans.lines import order_net
from ledgerloom.session import cut_lineage, new_run_dir, table


def _crm(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "crm_accounts")


def crm_unique(crm: DataFrame) -> DataFrame:
    """One row per ``crm_row_id`` (later deliveries are identical copies)."""
    return first_of_each_id(crm, "crm_row_id")


# --- cleansing ---------------------------------------------------------------------

def clean_names_of(crm: DataFrame) -> DataFrame:
    """Cleansed name (case kept), folded name and cleansed e-mail per CRM row."""
    return cleaned_names(crm_unique(crm)).select("crm_row_id", "name_clean", "name_folded", "email_clean")


def clean_account_names(spark: SparkSession, base: str) -> DataFrame:
    return clean_names_of(_crm(spark, base))


def coerce_fields_of(crm: DataFrame) -> DataFrame:
    """Typed balance and signup date per CRM row, with failure flags."""
    return coerced_fields(crm_unique(crm)).select(
        "crm_row_id", "balance_value", "balance_invalid", "signup_on", "signup_invalid")


def coerce_account_fields(spark: SparkSession, base: str) -> DataFrame:
    return coerce_fields_of(_crm(spark, base))


def standardized_codes(crm: DataFrame, code_map: DataFrame) -> DataFrame:
    """Each CRM row once, with its canonical segment and country added; unmapped values pass through."""
    d = standardized(crm_unique(crm), code_map, "segment", "segment", "segment_std")
    return standardized(d, code_map, "country", "country", "country_std")


def standardize_of(crm: DataFrame, code_map: DataFrame) -> DataFrame:
    """Canonical segment and country per CRM row."""
    return standardized_codes(crm, code_map).select("crm_row_id", "segment_std", "country_std")


def standardize_codes(spark: SparkSession, base: str) -> DataFrame:
    return standardize_of(_crm(spark, base), table(spark, base, "code_map"))


STANDARDIZE_CODES_SQL = """
WITH c AS (SELECT DISTINCT ON (crm_row_id) * FROM crm_accounts)
SELECT crm_row_id,
  CASE WHEN trim(segment) = '' OR segment IS NULL THEN NULL ELSE coalesce(s.canonical_value, trim(segment)) END AS segment_std,
  CASE WHEN trim(country) = '' OR country IS NULL THEN NULL ELSE coalesce(k.canonical_value, trim(country)) END AS country_std
FROM c LEFT JOIN code_map s ON s.domain = 'segment' AND s.raw_value = lower(trim(c.segment))
       LEFT JOIN code_map k ON k.domain = 'country' AND k.raw_value = lower(trim(c.country))
"""

# Segment placeholders that mean "no segment" (compared lower-cased).
SEGMENT_PLACEHOLDERS = ("n/a", "unknown")
UNKNOWN_SEGMENT = "UNKNOWN"


def fill_missing_of(crm: DataFrame, code_map: DataFrame) -> DataFrame:
    """Fill missing segments from the country's most frequent segment and
    missing balances from the segment's mean balance.

    The per-country and per-segment tables have one row per distinct value of
    a data column: they are broadcast while they are small, and otherwise a
    very frequent country or segment is dealt over many tasks.
    """
    d = standardized(crm_unique(crm), code_map, "segment", "segment", "segment_std", SEGMENT_PLACEHOLDERS)
    d = standardized(d, code_map, "country", "country", "country_std")
    d = coerced_fields(d).select("crm_row_id", "segment_std", "country_std", "balance_value")
    counts = (
        d.where(F.col("segment_std").isNotNull() & F.col("country_std").isNotNull())
        .groupBy("country_std", "segment_std").agg(F.count(F.lit(1)).alias("_n"))
    )
    best = Window.partitionBy("country_std").orderBy(F.desc("_n"), F.asc("segment_std"))
    mode = (
        counts.withColumn("_r", F.row_number().over(best)).where("_r = 1")
        .select("country_std", F.col("segment_std").alias("_mode"))
    )
    filled = join_per_key(d, cut_lineage(mode), "country_std", "left").withColumn(
        "segment_filled", F.coalesce("segment_std", "_mode", F.lit(UNKNOWN_SEGMENT)))
    means = filled.groupBy("segment_filled").agg(
        (F.sum("balance_value") / F.count("balance_value")).alias("_mean"))
    return join_per_key(filled, cut_lineage(means), "segment_filled", "left").select(
        "crm_row_id", "segment_filled",
        F.coalesce(F.col("balance_value"), F.round("_mean", 2).cast("decimal(14,2)")).alias("balance_filled"),
        (F.col("segment_std").isNull() | F.col("balance_value").isNull()).alias("was_filled"),
    )


def fill_missing_segment(spark: SparkSession, base: str) -> DataFrame:
    return fill_missing_of(_crm(spark, base), table(spark, base, "code_map"))


# --- quarantine ---------------------------------------------------------------------

def quarantine_rules(crm: DataFrame, code_map: DataFrame) -> DataFrame:
    """Every CRM row with the names of the rules it fails, in rule order."""
    d = is_known_code(crm_unique(crm), code_map, "country", "country", "_country_known")
    email_blank = F.col("email").isNull() | (F.trim("email") == "")
    country_blank = F.col("country").isNull() | (F.trim("country") == "")
    rules = [
        ("bad_ref", ~account_key().rlike(ACCOUNT_REF_PATTERN)),
        ("no_email", email_blank),
        ("bad_email", ~email_blank & ~email_shape_ok("email")),
        ("bad_balance", balance_invalid("balance")),
        ("bad_signup", date_invalid("signup_date")),
        ("unknown_country", ~country_blank & ~F.col("_country_known")),
    ]
    reasons = failed_rules(rules)
    return d.withColumn("reasons", reasons).drop("_country_known").withColumn(
        "is_valid", F.size("reasons") == 0)


def quarantine(crm: DataFrame, code_map: DataFrame, out_dir: str) -> DataFrame:
    """Write valid rows and rejects (with reasons) to separate outputs.

    Returns both outputs read back as ``crm_row_id, is_valid, reasons``.
    """
    checked = quarantine_rules(crm, code_map)
    valid_path, rejects_path = f"{out_dir}/valid", f"{out_dir}/rejects"
    checked.where("is_valid").drop("is_valid", "reasons").write.mode("overwrite").parquet(valid_path)
    checked.where("NOT is_valid").drop("is_valid").write.mode("overwrite").parquet(rejects_path)
    spark = crm.sparkSession
    valid = spark.read.parquet(valid_path).select(
        "crm_row_id", F.lit(True).alias("is_valid"), F.array().cast("array<string>").alias("reasons"))
    rejects = spark.read.parquet(rejects_path).select("crm_row_id", F.lit(False).alias("is_valid"), "reasons")
    return valid.unionByName(rejects)


def quarantine_accounts(spark: SparkSession, base: str) -> DataFrame:
    return quarantine(_crm(spark, base), table(spark, base, "code_map"),
                      new_run_dir(spark, "quarantine_accounts"))


# --- de-duplication -------------------------------------------------------------------

def exact_distinct(crm: DataFrame) -> DataFrame:
    """Distinct rows of the CRM export, every column compared (null equals null)."""
    return crm.distinct()


def dedup_exact_crm(spark: SparkSession, base: str) -> DataFrame:
    return exact_distinct(_crm(spark, base))


DEDUP_EXACT_CRM_SQL = "SELECT DISTINCT * FROM crm_accounts"


def revision_order() -> list[F.Column]:
    """Latest revision order: highest revision, then latest updated_at (null oldest), then highest id."""
    return [F.col("revision"), F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("crm_row_id")]


def latest_revisions(crm: DataFrame) -> DataFrame:
    """The latest revision of every account key, by a total order, and row count."""
    keyed = crm_unique(crm).select(
        account_key().alias("account_key"), "crm_row_id", "revision", "updated_at", "full_name", "email",
        "segment", "country")
    latest = latest_per_key(keyed, ["account_key"], revision_order(), count_as="n_rows")
    return latest.select("account_key", "crm_row_id", "revision", "updated_at", "full_name", "email", "n_rows",
                         "segment", "country")


def latest_account_revision(spark: SparkSession, base: str) -> DataFrame:
    return latest_revisions(_crm(spark, base)).drop("segment", "country")


LATEST_ACCOUNT_REVISION_SQL = """
WITH c AS (SELECT DISTINCT ON (crm_row_id) *, upper(trim(account_ref)) AS account_key FROM crm_accounts),
r AS (SELECT *, row_number() OVER (PARTITION BY account_key
        ORDER BY revision DESC, updated_at DESC NULLS LAST, crm_row_id DESC) AS rn,
        count(*) OVER (PARTITION BY account_key) AS n_rows FROM c)
SELECT account_key, crm_row_id, revision, updated_at, full_name, email, n_rows FROM r WHERE rn = 1
"""


def contact_groups(crm: DataFrame) -> DataFrame:
    """Group rows equal after cleansing name and e-mail; smallest id and size per group."""
    d = cleaned_names(crm_unique(crm))
    return duplicate_groups(d, "crm_row_id", {"name_folded": F.col("name_folded"), "email_clean": F.col("email_clean")})


def duplicate_contact_groups(spark: SparkSession, base: str) -> DataFrame:
    return contact_groups(_crm(spark, base))


# --- quality and profile ------------------------------------------------------------------

def account_rule_counts(crm: DataFrame, code_map: DataFrame) -> DataFrame:
    """Violations of the CRM account rules, one row per rule."""
    d = is_known_code(crm, code_map, "country", "country", "_country_known")
    email_blank = F.col("email").isNull() | (F.trim("email") == "")
    row_rules = [
        ("ref_format", F.lit(True), ~F.col("account_ref").rlike(ACCOUNT_REF_PATTERN)),
        ("email_present", F.lit(True), email_blank),
        ("email_shape", ~email_blank, ~email_shape_ok("email")),
        ("balance_parses", F.col("balance").isNotNull(), balance_invalid("balance")),
        ("signup_parses", F.col("signup_date").isNotNull(), date_invalid("signup_date")),
        ("country_mapped", F.col("country").isNotNull(), ~F.col("_country_known")),
    ]
    per_row = rule_counts(d, row_rules)
    copies = crm.groupBy("crm_row_id").agg(F.count(F.lit(1)).alias("_c")).agg(
        F.lit("row_repeated").alias("rule"),
        F.sum("_c").cast("bigint").alias("n_checked"),
        F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).cast("bigint").alias("n_failed"),
    )
    everything = F.struct(*[F.col(c) for c in crm.columns])
    tied = (
        crm.groupBy(account_key().alias("_k"), "revision")
        .agg(F.count(F.lit(1)).alias("_c"), F.count_distinct(everything).alias("_v"))
        .agg(
            F.lit("revision_tied").alias("rule"),
            F.sum("_c").cast("bigint").alias("n_checked"),
            F.coalesce(F.sum(F.when(F.col("_v") > 1, F.col("_c"))), F.lit(0)).cast("bigint").alias("n_failed"),
        )
    )
    return per_row.unionByName(copies).unionByName(tied)


def account_quality_checks(spark: SparkSession, base: str) -> DataFrame:
    return account_rule_counts(_crm(spark, base), table(spark, base, "code_map"))


def profile_crm_columns(spark: SparkSession, base: str) -> DataFrame:
    return profile_columns(_crm(spark, base))


PROFILE_CRM_COLUMNS_SQL = """
SELECT * FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"count(DISTINCT {c}) AS n_distinct, "
    + (f"count(*) FILTER (WHERE trim({c}) = '') AS n_blank, CAST(max(length({c})) AS INT) AS max_len "
       if s else "CAST(NULL AS BIGINT) AS n_blank, CAST(NULL AS INT) AS max_len ")
    + "FROM crm_accounts"
    for c, s in [("crm_row_id", 0), ("account_ref", 1), ("revision", 0), ("full_name", 1), ("email", 1),
                 ("phone", 1), ("segment", 1), ("country", 1), ("balance", 1), ("signup_date", 1),
                 ("updated_at", 0), ("source_file", 1)]
) + ")"


# --- versioned dimension ---------------------------------------------------------------------

def history_scd2(crm: DataFrame) -> DataFrame:
    """Versioned account dimension with validity intervals and a current flag.

    Versions are positioned in (account, revision, time, id) order by a range
    split, so an account with very many revisions spans several tasks.
    """
    d = crm_unique(crm).withColumn("account_key", account_key())
    positioned = keyed_positions(
        d, "account_key", [F.col("revision"), F.col("updated_at").asc_nulls_first(), F.col("crm_row_id")])
    numbered = keyed_running_sums(positioned, "account_key", {"_version": F.lit(1)})
    n = with_neighbours(numbered, "account_key", ["updated_at"], prev=False)
    return n.select(
        "account_key",
        F.col("_version").cast("int").alias("version_no"),
        "crm_row_id", "revision",
        clean_text("full_name").alias("full_name"),
        email_key("email").alias("email_key"),
        F.col("updated_at").alias("valid_from"),
        F.col("next_updated_at").alias("valid_to"),
        (~F.col("has_next")).alias("is_current"),
    )


def account_history_scd2(spark: SparkSession, base: str) -> DataFrame:
    return history_scd2(_crm(spark, base))


def attribute_changes(crm: DataFrame, code_map: DataFrame) -> DataFrame:
    """What changed from one version of an account to the next, a row for each attribute.

    Values are compared after cleansing, so another spelling of the same name, e-mail or code is no change. Each
    version meets its predecessor by position, so an account with very many revisions spans several tasks.
    """
    d = coerced_fields(cleaned_names(standardized_codes(crm, code_map))).withColumn("account_key", account_key())
    values = {"full_name": "name_folded", "email": "email_clean", "segment": "segment_std", "country": "country_std",
              "balance": "balance_value", "signup_date": "signup_on"}
    d = d.select("account_key", "revision", "updated_at", "crm_row_id",
                 F.array(*[F.col(c).cast("string") for c in values.values()]).alias("found"))
    positioned = keyed_positions(
        d, "account_key", [F.col("revision"), F.col("updated_at").asc_nulls_first(), F.col("crm_row_id")])
    numbered = keyed_running_sums(positioned, "account_key", {"_version": F.lit(1)})
    both = with_neighbours(numbered, "account_key", ["found"], nxt=False).where("has_prev")
    attributes = F.array(*map(F.lit, values)).alias("attribute")
    changes = both.select("account_key", F.col("_version").cast("int").alias("version_no"), F.col("updated_at").alias("changed_at"),
                          F.inline(F.arrays_zip(attributes, F.col("prev_found").alias("old_value"), F.col("found").alias("new_value"))))
    return changes.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "account_key", "version_no", "attribute", "old_value", "new_value", "changed_at")


def account_change_log(spark: SparkSession, base: str) -> DataFrame:
    return attribute_changes(_crm(spark, base), table(spark, base, "code_map"))


# --- matching across sources ------------------------------------------------------------------

def crm_web_email_match(crm: DataFrame, signups: DataFrame) -> DataFrame:
    """E-mail keys of latest CRM revisions and web sign-ups, matched on both sides."""
    c = (
        latest_revisions(crm).select(email_key("email").alias("email_key"))
        .where(F.col("email_key").isNotNull())
        .groupBy("email_key").agg(F.count(F.lit(1)).alias("n_crm_accounts"))
    )
    w = (
        signups.select(email_key("email").alias("email_key")).where(F.col("email_key").isNotNull())
        .groupBy("email_key").agg(F.count(F.lit(1)).alias("n_signups"))
    )
    both = c.join(w, "email_key", "full")
    side = (
        F.when(F.col("n_crm_accounts").isNotNull() & F.col("n_signups").isNotNull(), "both")
        .when(F.col("n_crm_accounts").isNotNull(), "crm_only").otherwise("web_only")
    )
    return both.select(
        "email_key",
        F.coalesce("n_crm_accounts", F.lit(0)).cast("bigint").alias("n_crm_accounts"),
        F.coalesce("n_signups", F.lit(0)).cast("bigint").alias("n_signups"),
        side.alias("match_side"),
    )


def crm_web_match(spark: SparkSession, base: str) -> DataFrame:
    return crm_web_email_match(_crm(spark, base), table(spark, base, "web_signups"))


CRM_WEB_MATCH_SQL = f"""
WITH l AS ({LATEST_ACCOUNT_REVISION_SQL}),
c AS (SELECT lower(trim(email)) AS k, count(*) AS n FROM l WHERE trim(email) <> '' GROUP BY 1),
w AS (SELECT lower(trim(email)) AS k, count(*) AS n FROM web_signups WHERE trim(email) <> '' GROUP BY 1)
SELECT coalesce(c.k, w.k) AS email_key, coalesce(c.n, 0) AS n_crm_accounts, coalesce(w.n, 0) AS n_signups,
  CASE WHEN c.k IS NOT NULL AND w.k IS NOT NULL THEN 'both' WHEN c.k IS NOT NULL THEN 'crm_only' ELSE 'web_only' END AS match_side
FROM c FULL JOIN w ON c.k = w.k
"""


def accounts_having_orders(crm: DataFrame, orders: DataFrame) -> DataFrame:
    """CRM accounts with at least one order (semi join: never multiplied by orders)."""
    # distinct first: each task passes an account on once, however many orders it has
    keys = orders.where(F.col("account_ref").isNotNull()).select(account_key().alias("account_key")).distinct()
    return latest_revisions(crm).select("account_key", "crm_row_id").join(keys, "account_key", "left_semi")


def accounts_with_orders(spark: SparkSession, base: str) -> DataFrame:
    return accounts_having_orders(_crm(spark, base), table(spark, base, "shop_orders"))


ACCOUNTS_WITH_ORDERS_SQL = f"""
WITH l AS ({LATEST_ACCOUNT_REVISION_SQL})
SELECT account_key, crm_row_id FROM l
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE upper(trim(o.account_ref)) = l.account_key)
"""


def lifetime_summary(crm: DataFrame, code_map: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One clean row per CRM account with lifetime order figures."""
    latest = latest_revisions(crm)
    acc = cleaned_names(latest).select("account_key", "name_clean", "segment", "country")
    acc = standardized(acc, code_map, "segment", "segment", "segment_std")
    acc = standardized(acc, code_map, "country", "country", "country_std").drop("segment", "country")
    keyed = orders.where(F.col("account_ref").isNotNull()).withColumn("account_key", account_key())
    per_order = keyed.groupBy("account_key").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts"))
    net = (
        order_net(lines, keyed, "account_key")
        .groupBy("account_key").agg(F.sum("net").alias("lifetime_net"))
    )
    return (
        acc.join(per_order, "account_key", "left").join(net, "account_key", "left")
        .select(
            "account_key", "name_clean", "segment_std", "country_std",
            F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
            "first_order_ts", "last_order_ts",
            F.coalesce("lifetime_net", F.lit(0.0)).alias("lifetime_net"),
        )
    )


def customer_lifetime_summary(spark: SparkSession, base: str) -> DataFrame:
    return lifetime_summary(
        _crm(spark, base), table(spark, base, "code_map"),
        table(spark, base, "shop_orders"), table(spark, base, "order_lines"))


# --- web sign-ups -------------------------------------------------------------------------------

BURST_GAP_SECONDS = 30 * 60


def signup_burst_groups(signups: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Collapse sign-ups of one e-mail into bursts separated by more than the gap.

    A burst starts where the previous sign-up of the e-mail is more than the
    gap earlier; bursts are numbered by a running count of starts. Both steps
    work on positions split by range, then bursts aggregate partially.
    """
    s = signups.select("signup_id", "created_at", email_key("email").alias("email_key")) \
        .where(F.col("email_key").isNotNull())
    positioned = keyed_positions(s, "email_key", [F.col("created_at"), F.col("signup_id")])
    n = with_neighbours(positioned, "email_key", ["created_at"], nxt=False)
    gap = micros_between("prev_created_at", "created_at")
    starts = n.withColumn(
        "_start", F.when(~F.col("has_prev") | (gap > gap_seconds * 1_000_000), 1).otherwise(0))
    numbered = keyed_running_sums(starts, "email_key", {"_burst": F.col("_start")})
    return numbered.groupBy("email_key", "_burst").agg(
        F.min(F.struct("created_at", "signup_id")).alias("_first"),
        F.max("created_at").alias("burst_end"),
        F.count(F.lit(1)).alias("n_signups"),
    ).select(
        F.col("_first.signup_id").alias("first_signup_id"), "email_key",
        F.col("_first.created_at").alias("burst_start"), "burst_end", "n_signups",
    )


def signup_bursts(spark: SparkSession, base: str) -> DataFrame:
    return signup_burst_groups(table(spark, base, "web_signups"))


SIGNUP_BURSTS_SQL = """
WITH s AS (SELECT signup_id, created_at, lower(trim(email)) AS email_key FROM web_signups WHERE trim(email) <> ''),
g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS st FROM s WINDOW w AS (PARTITION BY email_key ORDER BY created_at, signup_id)),
b AS (SELECT *, sum(st) OVER (PARTITION BY email_key ORDER BY created_at, signup_id ROWS UNBOUNDED PRECEDING) AS bn FROM g)
SELECT arg_min(signup_id, (created_at, signup_id)) AS first_signup_id, email_key, min(created_at) AS burst_start,
       max(created_at) AS burst_end, count(*) AS n_signups FROM b GROUP BY email_key, bn
"""

ATTRIBUTES_SCHEMA = (
    "device STRING, utm STRUCT<source: STRING, campaign: STRING>, referrer_code STRING, "
    "tags ARRAY<STRING>, consent STRUCT<email: BOOLEAN, sms: BOOLEAN>"
)


def attributes_of(signups: DataFrame, *others: str) -> DataFrame:
    """Typed columns from the JSON attributes of each sign-up; ``others`` are carried along."""
    ok = is_json_object("attributes")
    a = F.from_json("attributes", ATTRIBUTES_SCHEMA)
    s = signups.select("signup_id", *others, ok.alias("json_ok"), a.alias("a"))
    on = F.col("json_ok")
    tags = F.col("a.tags")
    return s.select(
        "signup_id", *others, "json_ok",
        F.when(on, F.col("a.device")).alias("device"),
        F.when(on, F.col("a.utm.source")).alias("utm_source"),
        F.when(on, F.col("a.utm.campaign")).alias("utm_campaign"),
        F.when(on, F.col("a.referrer_code")).alias("referrer_code"),
        F.when(on & tags.isNotNull(), F.size(tags)).cast("int").alias("n_tags"),
        F.when(on, F.try_element_at(tags, F.lit(1))).alias("first_tag"),
        F.when(on, F.col("a.consent.email")).alias("consent_email"),
    )


def signup_attributes(spark: SparkSession, base: str) -> DataFrame:
    return attributes_of(table(spark, base, "web_signups"))


SIGNUP_ATTRIBUTES_SQL = """
WITH s AS (SELECT signup_id, CASE WHEN json_valid(attributes) AND json_type(attributes) = 'OBJECT'
                                  THEN attributes END AS a FROM web_signups)
SELECT signup_id, a IS NOT NULL AS json_ok, a->>'$.device' AS device, a->>'$.utm.source' AS utm_source,
  a->>'$.utm.campaign' AS utm_campaign, a->>'$.referrer_code' AS referrer_code,
  CAST(json_array_length(a, '$.tags') AS INT) AS n_tags, a->>'$.tags[0]' AS first_tag,
  CAST(a->>'$.consent.email' AS BOOLEAN) AS consent_email
FROM s
"""


# --- reference SQL of the cleansing jobs (DuckDB dialect) ---------------------------------------

_DEDUPED = "c AS (SELECT DISTINCT ON (crm_row_id) * FROM crm_accounts)"
_CLEAN = ("trim(regexp_replace(regexp_replace({x}, '[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x7F-\\x9F]', '', 'g'), "
          "'[\\t\\n\\r\\p{{Z}}]+', ' ', 'g'))")


def _clean_sql(x: str) -> str:
    return _CLEAN.format(x=x)


CLEAN_ACCOUNT_NAMES_SQL = f"""
WITH {_DEDUPED},
x AS (SELECT crm_row_id, {_clean_sql('full_name')} AS name_clean, lower({_clean_sql('email')}) AS e FROM c)
SELECT crm_row_id, name_clean, lower(name_clean) AS name_folded, nullif(e, '') AS email_clean FROM x
"""

_MISSING = "(trim({x}) IS NULL OR lower(trim({x})) IN ('', 'unknown', 'n/a'))"
_BALANCE_OK = "regexp_full_match(trim(balance), '-?\\$?(\\d+|\\d{1,3}(,\\d{3})+)(\\.\\d{1,2})?')"
_BALANCE_VALUE = (f"CASE WHEN NOT {_MISSING.format(x='balance')} AND {_BALANCE_OK} "
                  "THEN TRY_CAST(replace(replace(trim(balance), '$', ''), ',', '') AS DECIMAL(14,2)) END")
_SIGNUP_VALUE = (
    f"CASE WHEN NOT {_MISSING.format(x='signup_date')} THEN coalesce("
    "CASE WHEN regexp_full_match(trim(signup_date), '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(trim(signup_date), '%Y-%m-%d') AS DATE) END, "
    "CASE WHEN regexp_full_match(trim(signup_date), '\\d{2}/\\d{2}/\\d{4}') THEN CAST(try_strptime(trim(signup_date), '%d/%m/%Y') AS DATE) END, "
    "CASE WHEN regexp_full_match(trim(signup_date), '\\d{8}') THEN CAST(try_strptime(trim(signup_date), '%Y%m%d') AS DATE) END) END"
)

COERCE_ACCOUNT_FIELDS_SQL = f"""
WITH {_DEDUPED}
SELECT crm_row_id, {_BALANCE_VALUE} AS balance_value,
  NOT {_MISSING.format(x='balance')} AND ({_BALANCE_VALUE}) IS NULL AS balance_invalid,
  {_SIGNUP_VALUE} AS signup_on,
  NOT {_MISSING.format(x='signup_date')} AND ({_SIGNUP_VALUE}) IS NULL AS signup_invalid
FROM c
"""

FILL_MISSING_SEGMENT_SQL = f"""
WITH {_DEDUPED},
s AS (SELECT c.crm_row_id,
        CASE WHEN trim(segment) = '' OR segment IS NULL OR lower(trim(segment)) IN ('n/a', 'unknown') THEN NULL
             ELSE coalesce(m.canonical_value, trim(segment)) END AS segment_std,
        CASE WHEN trim(country) = '' OR country IS NULL THEN NULL ELSE coalesce(k.canonical_value, trim(country)) END AS country_std,
        {_BALANCE_VALUE} AS balance_value
      FROM c LEFT JOIN code_map m ON m.domain = 'segment' AND m.raw_value = lower(trim(c.segment))
             LEFT JOIN code_map k ON k.domain = 'country' AND k.raw_value = lower(trim(c.country))),
mode AS (SELECT country_std, segment_std AS mode_segment FROM (
           SELECT country_std, segment_std, row_number() OVER (PARTITION BY country_std ORDER BY count(*) DESC, segment_std) AS r
           FROM s WHERE segment_std IS NOT NULL AND country_std IS NOT NULL GROUP BY country_std, segment_std) WHERE r = 1),
f AS (SELECT s.*, coalesce(s.segment_std, mode.mode_segment, 'UNKNOWN') AS segment_filled
      FROM s LEFT JOIN mode USING (country_std)),
mean AS (SELECT segment_filled, sum(balance_value) / count(balance_value) AS mb FROM f GROUP BY 1)
SELECT crm_row_id, segment_filled,
  coalesce(balance_value, CAST(round(mb, 2) AS DECIMAL(14,2))) AS balance_filled,
  segment_std IS NULL OR balance_value IS NULL AS was_filled
FROM f LEFT JOIN mean USING (segment_filled)
"""

QUARANTINE_ACCOUNTS_SQL = f"""
WITH {_DEDUPED},
r AS (SELECT crm_row_id, list_filter([
    CASE WHEN NOT regexp_full_match(upper(trim(account_ref)), 'AC-[0-9]{{10}}') THEN 'bad_ref' END,
    CASE WHEN email IS NULL OR trim(email) = '' THEN 'no_email' END,
    CASE WHEN NOT (email IS NULL OR trim(email) = '') AND length(trim(email)) - length(replace(trim(email), '@', '')) <> 1
         THEN 'bad_email' END,
    CASE WHEN NOT {_MISSING.format(x='balance')} AND ({_BALANCE_VALUE}) IS NULL THEN 'bad_balance' END,
    CASE WHEN NOT {_MISSING.format(x='signup_date')} AND ({_SIGNUP_VALUE}) IS NULL THEN 'bad_signup' END,
    CASE WHEN NOT (country IS NULL OR trim(country) = '')
          AND lower(trim(country)) NOT IN (SELECT raw_value FROM code_map WHERE domain = 'country')
         THEN 'unknown_country' END], lambda x: x IS NOT NULL) AS reasons
  FROM c)
SELECT crm_row_id, len(reasons) = 0 AS is_valid, reasons FROM r
"""

DUPLICATE_CONTACT_GROUPS_SQL = f"""
WITH {_DEDUPED},
x AS (SELECT crm_row_id, lower({_clean_sql('full_name')}) AS n, nullif(lower({_clean_sql('email')}), '') AS e FROM c),
g AS (SELECT n, e, min(crm_row_id) AS group_id, count(*) AS group_size FROM x GROUP BY n, e)
SELECT x.crm_row_id, g.group_id, g.group_size FROM x JOIN g ON x.n IS NOT DISTINCT FROM g.n AND x.e IS NOT DISTINCT FROM g.e
"""

ACCOUNT_QUALITY_CHECKS_SQL = f"""
WITH t AS (SELECT * FROM crm_accounts),
known AS (SELECT raw_value FROM code_map WHERE domain = 'country')
SELECT 'ref_format' AS rule, count(*) AS n_checked, count(*) FILTER (WHERE NOT regexp_full_match(account_ref, 'AC-[0-9]{{10}}')) AS n_failed FROM t
UNION ALL SELECT 'email_present', count(*), count(*) FILTER (WHERE email IS NULL OR trim(email) = '') FROM t
UNION ALL SELECT 'email_shape', count(*) FILTER (WHERE trim(email) <> ''),
  count(*) FILTER (WHERE trim(email) <> '' AND length(trim(email)) - length(replace(trim(email), '@', '')) <> 1) FROM t
UNION ALL SELECT 'balance_parses', count(balance),
  count(*) FILTER (WHERE NOT {_MISSING.format(x='balance')} AND ({_BALANCE_VALUE}) IS NULL) FROM t
UNION ALL SELECT 'signup_parses', count(signup_date),
  count(*) FILTER (WHERE NOT {_MISSING.format(x='signup_date')} AND ({_SIGNUP_VALUE}) IS NULL) FROM t
UNION ALL SELECT 'country_mapped', count(country),
  count(*) FILTER (WHERE country IS NOT NULL AND lower(trim(country)) NOT IN (SELECT raw_value FROM known)) FROM t
UNION ALL SELECT 'row_repeated', count(*), count(*) FILTER (WHERE crm_row_id IN
  (SELECT crm_row_id FROM t GROUP BY 1 HAVING count(*) > 1)) FROM t
UNION ALL SELECT 'revision_tied', (SELECT count(*) FROM t), coalesce((SELECT sum(n) FROM (
  SELECT count(*) AS n, count(DISTINCT (crm_row_id, account_ref, revision, full_name, email, phone, segment, country,
         balance, signup_date, updated_at, source_file)) AS v
  FROM t GROUP BY upper(trim(account_ref)), revision) WHERE v > 1), 0)
"""

ACCOUNT_HISTORY_SCD2_SQL = f"""
WITH {_DEDUPED},
v AS (SELECT *, upper(trim(account_ref)) AS account_key FROM c)
SELECT account_key,
  CAST(row_number() OVER w AS INT) AS version_no, crm_row_id, revision, {_clean_sql('full_name')} AS full_name,
  nullif(lower(trim(email)), '') AS email_key, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
  lead(crm_row_id) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY account_key ORDER BY revision, updated_at NULLS FIRST, crm_row_id)
"""

ACCOUNT_CHANGE_LOG_SQL = f"""
WITH h AS ({ACCOUNT_HISTORY_SCD2_SQL.strip()}), n AS ({CLEAN_ACCOUNT_NAMES_SQL.strip()}),
k AS ({STANDARDIZE_CODES_SQL.strip()}), t AS ({COERCE_ACCOUNT_FIELDS_SQL.strip()}),
v AS (SELECT account_key, version_no, valid_from, unnest([
        {{'attribute': 'full_name', 'value': name_folded}}, {{'attribute': 'email', 'value': email_clean}},
        {{'attribute': 'segment', 'value': segment_std}}, {{'attribute': 'country', 'value': country_std}},
        {{'attribute': 'balance', 'value': CAST(balance_value AS VARCHAR)}},
        {{'attribute': 'signup_date', 'value': CAST(signup_on AS VARCHAR)}}], recursive := true)
      FROM h JOIN n USING (crm_row_id) JOIN k USING (crm_row_id) JOIN t USING (crm_row_id))
SELECT b.account_key, b.version_no, b.attribute, a.value AS old_value, b.value AS new_value, b.valid_from AS changed_at
FROM v b JOIN v a ON a.account_key = b.account_key AND a.attribute = b.attribute AND a.version_no = b.version_no - 1
WHERE a.value IS DISTINCT FROM b.value
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH l AS ({LATEST_ACCOUNT_REVISION_SQL.strip()}),
a AS (SELECT l.account_key, r.full_name, r.segment, r.country FROM l JOIN crm_accounts r USING (crm_row_id)
      QUALIFY row_number() OVER (PARTITION BY l.account_key) = 1),
o AS (SELECT upper(trim(account_ref)) AS account_key, count(*) AS n_orders, min(order_ts) AS first_order_ts,
             max(order_ts) AS last_order_ts FROM shop_orders WHERE account_ref IS NOT NULL GROUP BY 1),
n AS (SELECT upper(trim(o.account_ref)) AS account_key,
             sum(x.qty * x.unit_price * (1 - coalesce(x.discount_pct, 0))) AS lifetime_net
      FROM (SELECT DISTINCT * FROM order_lines WHERE line_status <> 'void' AND unit_price IS NOT NULL) x
      JOIN shop_orders o USING (order_id) WHERE o.account_ref IS NOT NULL GROUP BY 1)
SELECT a.account_key, {_clean_sql('a.full_name')} AS name_clean,
  CASE WHEN trim(a.segment) = '' OR a.segment IS NULL THEN NULL ELSE coalesce(m.canonical_value, trim(a.segment)) END AS segment_std,
  CASE WHEN trim(a.country) = '' OR a.country IS NULL THEN NULL ELSE coalesce(k.canonical_value, trim(a.country)) END AS country_std,
  coalesce(o.n_orders, 0) AS n_orders, o.first_order_ts, o.last_order_ts, coalesce(n.lifetime_net, 0) AS lifetime_net
FROM a LEFT JOIN o USING (account_key) LEFT JOIN n USING (account_key)
  LEFT JOIN code_map m ON m.domain = 'segment' AND m.raw_value = lower(trim(a.segment))
  LEFT JOIN code_map k ON k.domain = 'country' AND k.raw_value = lower(trim(a.country))
"""


# --- point-in-time (as-of) account version of each order ----------------------------------------

_SINCE_EVER = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def account_version_at_order(crm: DataFrame, orders: DataFrame) -> DataFrame:
    """The account version in force when each order was placed.

    For an order with an account reference: the highest version of its
    account whose ``valid_from`` (null meaning since the start) is not after
    the order time; null when there is none (unknown account, or an order
    before the account's first version). Versions and orders of an account
    are merged into one time-ordered sequence, split by range, and a running
    ``max`` of the versions seen so far gives each order its version, so no
    order is paired with every version of its account.
    """
    versions = history_scd2(crm).select(
        "account_key",
        F.coalesce(F.col("valid_from"), F.expr(_SINCE_EVER)).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("version_no").cast("bigint").alias("_id"),
        F.struct("version_no", "crm_row_id").alias("_v"),
        F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("timestamp_ntz").alias("order_ts"),
    )
    keyed = orders.where(F.col("account_ref").isNotNull()).select(
        account_key().alias("account_key"),
        F.col("order_ts").alias("_t"),
        F.lit(1).alias("_kind"),
        F.col("order_id").alias("_id"),
        F.lit(None).cast("struct<version_no:int,crm_row_id:bigint>").alias("_v"),
        "order_id", "order_ts",
    )
    seq = versions.unionByName(keyed)
    positioned = keyed_positions(seq, "account_key", [F.col("_t"), F.col("_kind"), F.col("_id")])
    asof = keyed_running(positioned, "account_key", {"_asof": ("max", F.col("_v"))})
    return asof.where(F.col("_kind") == 1).select(
        "order_id", "account_key", "order_ts",
        F.col("_asof.version_no").alias("version_no"), F.col("_asof.crm_row_id").alias("crm_row_id"),
    )


def orders_with_account_version(spark: SparkSession, base: str) -> DataFrame:
    return account_version_at_order(_crm(spark, base), table(spark, base, "shop_orders"))


ORDERS_WITH_ACCOUNT_VERSION_SQL = f"""
WITH v AS ({ACCOUNT_HISTORY_SCD2_SQL.strip()}),
o AS (SELECT order_id, upper(trim(account_ref)) AS account_key, order_ts FROM shop_orders WHERE account_ref IS NOT NULL),
m AS (SELECT o.order_id, max(v.version_no) AS version_no FROM o JOIN v ON v.account_key = o.account_key
        AND coalesce(v.valid_from, TIMESTAMP '0001-01-01') <= o.order_ts GROUP BY o.order_id)
SELECT o.order_id, o.account_key, o.order_ts, m.version_no, v.crm_row_id
FROM o LEFT JOIN m USING (order_id) LEFT JOIN v ON v.account_key = o.account_key AND v.version_no = m.version_no
"""
