"""Cleansing operators for account records: text, typed fields, codes, rules.

All operators are column expressions or joins against small code tables, so
they run inside whole-stage code generation on every partition and never need
the records of one account together in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.parse import balance_invalid, balance_value, date_invalid, parse_date
from ledgerloom.functions.text import clean_text, fold_case
from ledgerloom.session import bounded_broadcast

# Natural account reference: "AC-" followed by ten digits.
ACCOUNT_REF_PATTERN = r"^AC-[0-9]{10}\z"
# An e-mail address must hold exactly one '@'.
ONE_AT_PATTERN = r"^[^@]*@[^@]*\z"


def first_of_each_id(df: DataFrame, id_col: str) -> DataFrame:
    """Drop rows repeating an id already seen; repeats are identical copies."""
    return df.dropDuplicates([id_col])


def cleaned_names(df: DataFrame) -> DataFrame:
    """Add ``name_clean``, ``name_folded`` and ``email_clean``."""
    name_clean = clean_text("full_name")
    email = fold_case(clean_text("email"))
    return df.select(
        "*",
        name_clean.alias("name_clean"),
        fold_case(name_clean).alias("name_folded"),
        F.when(email != "", email).alias("email_clean"),
    )


def coerced_fields(df: DataFrame, balance: str = "balance", signup: str = "signup_date") -> DataFrame:
    """Add typed balance and signup date with their failure flags."""
    return df.select(
        "*",
        balance_value(balance).alias("balance_value"),
        balance_invalid(balance).alias("balance_invalid"),
        parse_date(signup).alias("signup_on"),
        date_invalid(signup).alias("signup_invalid"),
    )


def code_lookup(code_map: DataFrame, domain: str) -> DataFrame:
    """``raw_value -> canonical_value`` of one domain, broadcast while small.

    Fails on a spelling with two different codes, which would multiply rows; repeated identical entries count once.
    """
    m = code_map.where(F.col("domain") == domain).select("raw_value", "canonical_value").distinct()
    repeated = m.groupBy("raw_value").count().where("count > 1").select("raw_value").limit(5).collect()
    if repeated:
        raise ValueError(f"code map {domain}: several codes for {', '.join(repr(r[0]) for r in repeated)}")
    return bounded_broadcast(m)


def standardized(
    df: DataFrame, code_map: DataFrame, col: str, domain: str, out: str,
    missing: Sequence[str] = (),
) -> DataFrame:
    """Map a column's variant spellings to canonical codes.

    The value is trimmed and lower-cased for the lookup. A match gives the
    canonical value, an unmatched value passes through trimmed with its case
    kept, and null, blank or any ``missing`` marker (lower case) gives null.
    """
    raw = F.trim(F.col(col))
    probe = F.lower(raw)
    absent = raw.isNull() | (raw == "")
    if missing:
        absent = absent | probe.isin(*missing)
    lookup = code_lookup(code_map, domain).withColumnRenamed("raw_value", f"_{out}_raw") \
        .withColumnRenamed("canonical_value", f"_{out}_canon")
    joined = df.withColumn(f"_{out}_probe", probe).join(
        lookup, F.col(f"_{out}_probe") == F.col(f"_{out}_raw"), "left")
    value = F.when(absent, F.lit(None).cast("string")).otherwise(F.coalesce(F.col(f"_{out}_canon"), raw))
    return joined.withColumn(out, value).drop(f"_{out}_probe", f"_{out}_raw", f"_{out}_canon")


def is_known_code(df: DataFrame, code_map: DataFrame, col: str, domain: str, out: str) -> DataFrame:
    """Add a boolean ``out``: the trimmed, lower-cased value is a raw code of ``domain``."""
    keys = code_lookup(code_map, domain).select(F.col("raw_value").alias(f"_{out}_k"))
    joined = df.join(keys, F.lower(F.trim(F.col(col))) == F.col(f"_{out}_k"), "left")
    return joined.withColumn(out, F.col(f"_{out}_k").isNotNull()).drop(f"_{out}_k")


def email_shape_ok(email: str | Column = "email") -> Column:
    """The trimmed e-mail holds exactly one '@'."""
    e = F.col(email) if isinstance(email, str) else email
    return F.trim(e).rlike(ONE_AT_PATTERN)


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the failed rules, in rule order; a rule that is null has failed."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(failed, F.lit(True)), F.lit(name)) for name, failed in rules
    ]))
