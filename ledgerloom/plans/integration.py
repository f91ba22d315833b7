"""Multi-source ETL: partner file ingest, source integration, the account master.

The three account sources (CRM export, web sign-ups, partner files) are mapped
onto one record schema and stacked with ``unionByName``; cleansing and
de-duplication then run on the stacked records. Every load writes its outputs
under a fresh folder, so a rerun never reads what it is overwriting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import micros_between
from ledgerloom.functions.keys import account_key, account_key_or_null, email_key
from ledgerloom.functions.parse import is_missing
from ledgerloom.functions.text import clean_text
from ledgerloom.operators.cleanse import ONE_AT_PATTERN, standardized
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import join_per_key
from ledgerloom.sources.landing import (
    RECORD_COLUMNS,
    file_date_midnight,
    is_retry,
    line_kind,
    original_file,
    parse_records,
)
from ledgerloom.sources.tables import extract_typed
from ledgerloom.session import cut_lineage, new_run_dir

# Source order used to break ties between records (lower wins).
SOURCE_RANK = {"crm": 1, "web": 2, "partner": 3}

INGEST_COLUMNS = ("file_name", "line_no", "format", *RECORD_COLUMNS, "corrupt_record")


# --- partner files ---------------------------------------------------------------------

def ingest_partner_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse partner lines; write valid records and quarantined lines separately.

    The quarantine keeps file name, line number and the raw line. Both outputs
    are read back and returned together in the ingest schema.
    """
    spark = lines.sparkSession
    parsed = parse_records(lines)
    records_path, quarantine_path = f"{out_dir}/records", f"{out_dir}/quarantine"
    parsed.where(F.col("corrupt_record").isNull()).drop("corrupt_record") \
        .write.mode("overwrite").parquet(records_path)
    parsed.where(F.col("corrupt_record").isNotNull()) \
        .select("file_name", "line_no", "format", F.col("corrupt_record").alias("payload")) \
        .write.mode("overwrite").parquet(quarantine_path)
    valid = spark.read.parquet(records_path).withColumn("corrupt_record", F.lit(None).cast("string"))
    bad = spark.read.parquet(quarantine_path).select(
        "file_name", "line_no", "format",
        *[F.lit(None).cast(t).alias(c) for c, t in zip(
            RECORD_COLUMNS, ("bigint", "string", "string", "string", "string", "double", "date"))],
        F.col("payload").alias("corrupt_record"),
    )
    return valid.select(*INGEST_COLUMNS).unionByName(bad.select(*INGEST_COLUMNS))


def ingest_landing_files(spark: SparkSession, base: str) -> DataFrame:
    return ingest_partner_lines(extract_typed(spark, base, "landing_lines"),
                                new_run_dir(spark, "ingest_landing_files"))


def file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, empty lines, headers, valid and corrupt records, retry flag."""
    kinds = line_kind(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == "empty").alias("n_empty"),
        F.count_if(F.col("kind") == "header").alias("n_header"),
    )
    recs = parse_records(lines).groupBy("file_name").agg(
        F.count_if(F.col("corrupt_record").isNull()).alias("n_valid"),
        F.count_if(F.col("corrupt_record").isNotNull()).alias("n_corrupt"),
    )
    fn = F.col("file_name")
    return kinds.join(recs, "file_name", "left").select(
        "file_name", "n_lines", "n_empty", "n_header",
        F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
        F.coalesce("n_corrupt", F.lit(0)).cast("bigint").alias("n_corrupt"),
        is_retry(fn).alias("is_retry"),
        F.when(is_retry(fn), original_file(fn)).alias("original_file"),
    )


def landing_file_audit(spark: SparkSession, base: str) -> DataFrame:
    return file_audit(extract_typed(spark, base, "landing_lines"))


# --- integration -------------------------------------------------------------------------

INTEGRATED_COLUMNS = (
    "source", "source_id", "account_ref", "full_name", "email", "phone", "country", "segment", "record_time",
)


def integrate_sources(crm: DataFrame, signups: DataFrame, partner_records: DataFrame) -> DataFrame:
    """Stack the three account sources on one schema, tagging each row's source.

    Values are not cleaned; a column a source lacks is null.
    """
    c = crm.select(
        F.lit("crm").alias("source"), F.col("crm_row_id").alias("source_id"), "account_ref",
        "full_name", "email", "phone", "country", "segment", F.col("updated_at").alias("record_time"))
    w = signups.select(
        F.lit("web").alias("source"), F.col("signup_id").alias("source_id"), "account_ref",
        F.when(F.col("last_name").isNull(), F.col("first_name"))
        .otherwise(F.concat_ws(" ", "first_name", "last_name")).alias("full_name"),
        "email", "phone", F.col("country_code").alias("country"),
        F.col("created_at").alias("record_time"))
    p = partner_records.select(
        F.lit("partner").alias("source"), F.col("partner_id").alias("source_id"), "account_ref",
        "full_name", "email", "country", file_date_midnight(F.col("file_name")).alias("record_time"))
    return c.unionByName(w, allowMissingColumns=True).unionByName(p, allowMissingColumns=True) \
        .select(*INTEGRATED_COLUMNS)


def valid_partner_records(lines: DataFrame) -> DataFrame:
    """Partner records that parsed, with their file name."""
    return parse_records(lines).where(F.col("corrupt_record").isNull())


def integrate_account_sources(spark: SparkSession, base: str) -> DataFrame:
    return integrate_sources(
        extract_typed(spark, base, "crm_accounts"), extract_typed(spark, base, "web_signups"),
        valid_partner_records(extract_typed(spark, base, "landing_lines")))


# --- account master --------------------------------------------------------------------------

def _rank(source: F.Column) -> F.Column:
    expr = F.lit(None).cast("int")
    for name, r in SOURCE_RANK.items():
        expr = F.when(source == name, r).otherwise(expr)
    return expr


def _retried_duplicates(partner: DataFrame, landing: DataFrame) -> DataFrame:
    """Flag partner records of a retried file whose original file was also loaded.

    The list of landed file names has one row per file; adaptive execution
    broadcasts it at run time once its measured size is known.
    """
    files = landing.select(F.col("file_name").alias("_loaded")).distinct()
    cond = is_retry(F.col("file_name")) & (original_file(F.col("file_name")) == F.col("_loaded"))
    return partner.join(files, cond, "left").withColumn("_dup", F.col("_loaded").isNotNull()).drop("_loaded")


def account_master(crm: DataFrame, signups: DataFrame, landing: DataFrame, out_dir: str) -> DataFrame:
    """Load the account master (one row per e-mail key) and return a balanced audit.

    Step 1 drops repeated CRM rows and records of retried partner files whose
    original was loaded (duplicates); step 2 rejects records without a valid
    e-mail; step 3 keeps one record per e-mail key: latest time (null oldest),
    then source order, then lowest id. Writes ``master`` and ``rejects`` under
    ``out_dir`` and fails when rows in differ from loaded + rejected +
    duplicates for any source.
    """
    spark = crm.sparkSession
    # Stage 1: parsed partner records (with their retry flag) and the
    # first-pass records are written once and read back, so later steps
    # neither re-parse nor recompute them.
    _retried_duplicates(valid_partner_records(landing), landing) \
        .write.mode("overwrite").parquet(f"{out_dir}/partner_records")
    partner = spark.read.parquet(f"{out_dir}/partner_records")
    first_pass = integrate_sources(
        crm.dropDuplicates(["crm_row_id"]), signups, partner.where(~F.col("_dup")))
    valid_email = F.col("email_key").isNotNull() & F.col("email_key").rlike(ONE_AT_PATTERN)
    reason = F.when(F.col("email_key").isNull(), "no_email").when(~valid_email, "bad_email")
    first_pass.withColumn("email_key", email_key("email")).withColumn("reason", reason) \
        .write.mode("overwrite").parquet(f"{out_dir}/records")
    recs = spark.read.parquet(f"{out_dir}/records")

    accepted = recs.where(F.col("reason").isNull())
    order = F.struct(
        F.col("record_time").isNotNull().alias("_has_time"), F.col("record_time").alias("_time"),
        (-_rank(F.col("source"))).alias("_neg_rank"), (-F.col("source_id")).alias("_neg_id"),
        *[F.col(c) for c in INTEGRATED_COLUMNS],
    )
    winners = accepted.groupBy("email_key").agg(F.max(order).alias("_w"))
    master_path, rejects_path = f"{out_dir}/master", f"{out_dir}/rejects"
    winners.select("email_key", *[F.col(f"_w.{c}").alias(c) for c in INTEGRATED_COLUMNS]) \
        .write.mode("overwrite").parquet(master_path)
    recs.where(F.col("reason").isNotNull()).select(*INTEGRATED_COLUMNS, "email_key", "reason") \
        .write.mode("overwrite").parquet(rejects_path)
    master = spark.read.parquet(master_path)
    rejects = spark.read.parquet(rejects_path)

    # Independent counts per source for the audit.
    rows_in = (
        crm.select(F.lit("crm").alias("source"))
        .unionByName(signups.select(F.lit("web").alias("source")))
        .unionByName(partner.select(F.lit("partner").alias("source")))
        .groupBy("source").agg(F.count(F.lit(1)).alias("rows_in"))
    )
    repeated = (
        crm.groupBy("crm_row_id").agg((F.count(F.lit(1)) - 1).alias("_extra"))
        .agg(F.sum("_extra").alias("n")).select(F.lit("crm").alias("source"), "n")
        .unionByName(partner.where("_dup").groupBy().agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit("partner").alias("source"), "n"))
    )
    # Neither source nor id tells two records apart, so the losers are counted, not looked up.
    losers = (
        accepted.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
        .unionByName(master.groupBy("source").agg((-F.count(F.lit(1))).alias("n")))
    )
    dups = repeated.unionByName(losers).groupBy("source").agg(F.sum("n").alias("duplicates"))
    loaded = master.groupBy("source").agg(F.count(F.lit(1)).alias("loaded"))
    rejected = rejects.groupBy("source").agg(F.count(F.lit(1)).alias("rejected"))
    audit = (
        rows_in.join(loaded, "source", "left").join(rejected, "source", "left").join(dups, "source", "left")
        .select(
            "source",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("rows_in", "loaded", "rejected", "duplicates")],
        )
    )
    rows = audit.collect()
    for r in rows:
        if r.rows_in != r.loaded + r.rejected + r.duplicates:
            raise RuntimeError(f"account master audit does not balance for {r.source}: {r.asDict()}")
    return spark.createDataFrame(rows, audit.schema)


def load_account_master(spark: SparkSession, base: str) -> DataFrame:
    return account_master(
        extract_typed(spark, base, "crm_accounts"), extract_typed(spark, base, "web_signups"),
        extract_typed(spark, base, "landing_lines"), new_run_dir(spark, "account_master"))


# --- entity resolution ------------------------------------------------------------------------

# Rank of records without an id. They link others, but are no members of an entity.
LINK_ONLY = max(SOURCE_RANK.values()) + 1


def resolve_entities(records: DataFrame) -> DataFrame:
    """Resolve integrated account records into entities linked by shared keys.

    Records sharing a non-null e-mail key or account key are linked, and
    entities are the connected components of those links. Each record is
    named by the member with the smallest (source rank, id). Records without an
    id take part in the links only.
    """
    email, account = email_key("email"), account_key_or_null("account_ref")
    nameless = F.struct(F.lit(LINK_ONLY).alias("rank"), F.xxhash64(email, account).alias("id"))
    node = F.when(F.col("source_id").isNull(), nameless).otherwise(F.struct(_rank(F.col("source")).alias("rank"), F.col("source_id").alias("id")))
    # The records are keyed once; nodes and edges both read the copy.
    keyed = cut_lineage(records.select(node.alias("node"), email.alias("_e"), account.alias("_a")))
    edges = keyed.select("node", F.concat(F.lit("e:"), "_e").alias("key")).where("key IS NOT NULL") \
        .unionByName(keyed.select("node", F.concat(F.lit("a:"), "_a").alias("key")).where("key IS NOT NULL"))
    nodes = keyed.select("node").distinct()
    labels = connected_components(nodes, edges).where(F.col("node.rank") != LINK_ONLY)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("entity_size"))
    names = F.create_map(*[x for name, r in SOURCE_RANK.items() for x in (F.lit(r), F.lit(name))])
    return join_per_key(labels, sizes, "label").select(
        names[F.col("node.rank")].alias("source"), F.col("node.id").alias("source_id"),
        names[F.col("label.rank")].alias("entity_source"), F.col("label.id").alias("entity_id"),
        "entity_size",
    )


def account_entities(crm: DataFrame, signups: DataFrame, landing: DataFrame) -> DataFrame:
    """:func:`resolve_entities` over the records of all three account sources."""
    return resolve_entities(integrate_sources(crm.dropDuplicates(["crm_row_id"]), signups, valid_partner_records(landing)))


def account_match_components(spark: SparkSession, base: str) -> DataFrame:
    return account_entities(
        extract_typed(spark, base, "crm_accounts"), extract_typed(spark, base, "web_signups"),
        extract_typed(spark, base, "landing_lines"))


# --- golden records -------------------------------------------------------------------------------

GOLDEN_ATTRIBUTES = ("full_name", "email", "account_key", "phone", "country", "segment")


def best_value(attribute: str) -> F.Column:
    """The value of the latest record that has one; of equally late ones by source order, then the smallest.

    The oldest records are those without a time. This is one partial aggregate, whatever the size of an entity.
    """
    age = -micros_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), "record_time")
    ranked = F.struct(F.col("record_time").isNull().alias("_timeless"), age.alias("_age"), _rank(F.col("source")).alias("_rank"), F.col(attribute).alias("value"))
    return F.min(F.when(F.col(attribute).isNotNull(), ranked))["value"].alias(attribute)


def golden_records(crm: DataFrame, signups: DataFrame, landing: DataFrame, code_map: DataFrame, out_dir: str) -> DataFrame:
    """Merge all records of each entity into one, attribute by attribute, and write the table ``golden``.

    Values are cleansed and mapped to their codes first; blanks, ``n/a`` and ``unknown`` are no values. The integrated
    records are written once to ``records``, from which entities and values are both taken.
    """
    spark = crm.sparkSession
    integrate_sources(crm.dropDuplicates(["crm_row_id"]), signups, valid_partner_records(landing)).write.parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    members = resolve_entities(records)
    coded = standardized(records, code_map, "segment", "segment", "segment_std")
    coded = standardized(coded, code_map, "country", "country", "country_std")
    cleaned = {"full_name": clean_text("full_name"), "email": email_key("email"), "account_key": account_key("account_ref"),
               "phone": F.trim("phone"), "country": F.col("country_std"), "segment": F.col("segment_std")}
    values = coded.select("source", "source_id", "record_time", *(F.when(~is_missing(v), v).alias(n) for n, v in cleaned.items()))
    golden = (values.join(members, ["source", "source_id"]).groupBy("entity_source", "entity_id", "entity_size")
              .agg(F.count_distinct("source").cast("int").alias("n_sources"), *(best_value(a) for a in GOLDEN_ATTRIBUTES)))
    golden.write.parquet(f"{out_dir}/golden")
    return spark.read.parquet(f"{out_dir}/golden")


def account_golden_records(spark: SparkSession, base: str) -> DataFrame:
    return golden_records(
        extract_typed(spark, base, "crm_accounts"), extract_typed(spark, base, "web_signups"), extract_typed(spark, base, "landing_lines"),
        extract_typed(spark, base, "code_map"), new_run_dir(spark, "golden_records"))


# --- coverage of the code map ------------------------------------------------------------

def code_usage(code_map: DataFrame, used: dict[str, list[DataFrame]]) -> DataFrame:
    """Compare the code map with the spellings in use.

    ``used`` holds for each domain one-column frames of raw values. Values are counted by spelling before they meet the map, and
    both are stacked and added up, so a very frequent spelling is one row and an entry that nothing uses stays. A
    spelling with several entries is ``repeated``, whether their codes agree or not.
    """
    key = "lower(trim({0}))"
    rows = code_map.selectExpr("domain", f"{key.format('raw_value')} as raw_key", "canonical_value", "1L as entries", "0L as rows")
    for domain, frames in used.items():
        for frame in frames:
            counted = frame.toDF("value").selectExpr(f"{key.format('value')} as raw_key").where("raw_key <> ''").groupBy("raw_key").agg(F.count("*").alias("rows"))
            rows = rows.unionByName(counted.withColumn("domain", F.lit(domain)).withColumn("entries", F.lit(0).cast("long")), allowMissingColumns=True)
    state = (F.when(F.col("n_entries") > 1, "repeated").when(F.col("n_entries") == 0, "unmapped")
             .when(F.col("n_rows") == 0, "unused").otherwise("mapped"))
    return rows.groupBy("domain", "raw_key").agg(
        F.sum("rows").alias("n_rows"), F.sum("entries").alias("n_entries"), F.count_distinct("canonical_value").alias("n_canonical"),
    ).withColumn("state", state)


def code_map_coverage(spark: SparkSession, base: str) -> DataFrame:
    crm, signups, landing, orders, changes, code_map = (
        extract_typed(spark, base, name) for name in ("crm_accounts", "web_signups", "landing_lines", "shop_orders", "order_changes", "code_map"))
    return code_usage(code_map, {
        "country": [crm.select("country"), signups.select("country_code"), valid_partner_records(landing).select("country")],
        "segment": [crm.select("segment")],
        "order_status": [orders.select("status"), changes.select("status")],
    })
