"""Parsing of raw partner file lines (CSV and JSON lines) into typed records.

Each landed line is parsed where it lies, with JVM-side expressions only: a
regular expression validates the CSV field layout, ``from_csv`` and
``from_json`` read the fields under a declared record schema, and a record
that fails any check keeps its raw text in ``corrupt_record`` instead of being
dropped. Lines never need to meet other lines, so parsing adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.parse import is_json_object
from ledgerloom.session import spread

# Header of partner CSV files; it also fixes the field order.
CSV_HEADER = "partner_id,account_ref,full_name,email,country,balance,signup_date"
CSV_FIELDS = tuple(CSV_HEADER.split(","))

# One CSV field: double-quoted (quotes inside doubled) or unquoted without quotes or commas.
# Possessive, so a long field is read without a stack frame for each character.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
CSV_RECORD_PATTERN = rf"^{_FIELD}(?:,{_FIELD}){{{len(CSV_FIELDS) - 1}}}\z"

# Declared schema of a partner JSON record; nested contact, extra keys ignored.
JSON_RECORD_SCHEMA = (
    "partner_id BIGINT, account_ref STRING, name STRING, "
    "contact STRUCT<email: STRING, phone: STRING>, country STRING, balance DOUBLE, signup STRING"
)

RECORD_COLUMNS = (
    "partner_id", "account_ref", "full_name", "email", "country", "balance", "signup_date",
)

ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
# A plain decimal number: casts alone also accept NaN, Infinity and type suffixes.
NUMBER = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def strip_one_cr(payload: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(payload, r"\r\z", "")


def line_format(file_name: Column) -> Column:
    """``csv`` or ``json`` from the file extension; null for anything else."""
    return F.when(file_name.endswith(".csv"), "csv").when(file_name.endswith(".jsonl"), "json")


def line_kind(df: DataFrame) -> DataFrame:
    """Add ``format``, the cleaned ``_text`` and ``kind`` (empty, header or record)."""
    text = strip_one_cr(F.col("payload"))
    fmt = line_format(F.col("file_name"))
    kind = (
        F.when(text == "", "empty")
        .when((fmt == "csv") & (text == CSV_HEADER), "header")
        .otherwise("record")
    )
    return df.select("*", fmt.alias("format"), text.alias("_text"), kind.alias("kind"))


def _iso_date(s: Column) -> Column:
    return F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def _csv_record(rec: Column, shape_ok: Column) -> tuple[dict[str, Column], Column]:
    # An empty field is null; text is otherwise kept exactly as written.
    f = {k: F.when(rec[k] != "", rec[k]) for k in CSV_FIELDS}
    pid_ok = f["partner_id"].isNull() | (
        f["partner_id"].rlike(r"^[+-]?\d+\z") & f["partner_id"].try_cast("bigint").isNotNull())
    bal = F.when(f["balance"].rlike(NUMBER), f["balance"].try_cast("double"))
    bal_ok = f["balance"].isNull() | bal.isNotNull()
    date = _iso_date(f["signup_date"])
    date_ok = f["signup_date"].isNull() | date.isNotNull()
    ok = shape_ok & pid_ok & bal_ok & date_ok
    values = {
        "partner_id": f["partner_id"].try_cast("bigint"),
        "account_ref": f["account_ref"],
        "full_name": f["full_name"],
        "email": f["email"],
        "country": f["country"],
        "balance": bal,
        "signup_date": date,
    }
    return values, ok


def _json_record(rec: Column, is_object: Column, raw_pid: Column, raw_bal: Column) -> tuple[dict[str, Column], Column]:
    date = _iso_date(rec["signup"])
    ok = (
        is_object
        & (rec["partner_id"].isNotNull() | raw_pid.isNull())
        & ((rec["balance"].isNotNull() & raw_bal.rlike(NUMBER)) | raw_bal.isNull())
        & (rec["signup"].isNull() | date.isNotNull())
    )
    values = {
        "partner_id": rec["partner_id"],
        "account_ref": rec["account_ref"],
        "full_name": rec["name"],
        "email": rec["contact"]["email"],
        "country": rec["country"],
        "balance": rec["balance"],
        "signup_date": date,
    }
    return values, ok


CSV_RECORD_SCHEMA = ", ".join(f"{f} STRING" for f in CSV_FIELDS)


def parse_records(lines: DataFrame) -> DataFrame:
    """Typed partner records for every non-empty, non-header line.

    Columns: ``file_name, line_no, format``, the record columns, and
    ``corrupt_record`` (the raw payload when the line does not parse, else null).

    Each line is parsed once, by the reader of its format, into a struct
    column; field checks and values then read that struct.
    """
    kinds = line_kind(spread(lines)).where(F.col("kind") == "record")
    text = F.col("_text")
    is_csv = F.col("format") == "csv"
    is_json = F.col("format") == "json"
    parsed = kinds.select(
        "file_name", "line_no", "format", "payload",
        F.when(is_csv, F.from_csv(text, CSV_RECORD_SCHEMA, {"quote": '"', "escape": '"'})).alias("_c"),
        F.when(is_csv, text.rlike(CSV_RECORD_PATTERN)).alias("_shape"),
        F.when(is_json, F.from_json(text, JSON_RECORD_SCHEMA)).alias("_j"),
        F.when(is_json, is_json_object(text)).alias("_obj"),
        F.when(is_json, F.get_json_object(text, "$.partner_id")).alias("_raw_pid"),
        F.when(is_json, F.get_json_object(text, "$.balance")).alias("_raw_bal"),
    )
    csv_vals, csv_ok = _csv_record(F.col("_c"), F.col("_shape"))
    json_vals, json_ok = _json_record(F.col("_j"), F.col("_obj"), F.col("_raw_pid"), F.col("_raw_bal"))
    fmt = F.col("format")
    ok = F.coalesce(F.when(fmt == "csv", csv_ok).when(fmt == "json", json_ok), F.lit(False))
    typed = parsed.select(
        "file_name", "line_no", "format", "payload", ok.alias("_ok"),
        *[F.when(fmt == "csv", csv_vals[c]).when(fmt == "json", json_vals[c]).alias(c) for c in RECORD_COLUMNS],
    )
    return typed.select(
        "file_name", "line_no", "format",
        *[F.when(F.col("_ok"), F.col(c)).alias(c) for c in RECORD_COLUMNS],
        F.when(~F.col("_ok"), F.col("payload")).alias("corrupt_record"),
    )


def file_date_midnight(file_name: Column) -> Column:
    """Midnight of the ``yyyy-MM-dd`` date embedded in a file name."""
    d = F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})", 1)
    return F.to_timestamp_ntz(F.when(d != "", d), F.lit("yyyy-MM-dd"))


RETRY_SUFFIX = r"_retry(\.[^.]*)$"


def is_retry(file_name: Column) -> Column:
    """The file is a retried delivery (``_retry`` right before the extension)."""
    return file_name.rlike(RETRY_SUFFIX)


def original_file(file_name: Column) -> Column:
    """The file name with ``_retry`` removed."""
    return F.regexp_replace(file_name, RETRY_SUFFIX, "$1")
