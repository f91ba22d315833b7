"""Parsing of free-text balances and dates into typed values with failure flags.

A value is first trimmed; null, empty, ``unknown`` and ``n/a`` (any case) are
*missing*: typed value null and no failure. Any other value that does not parse
gives null and a failure flag, so a bad value is never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that mean "no value" in text fields (compared lower-cased).
MISSING_MARKERS = ("", "unknown", "n/a")

# Optional minus, optional dollar sign, plain digits or 1-3 digits followed by
# comma-separated groups of three, optional decimal part of one or two digits.
BALANCE_PATTERN = r"^-?\$?(\d+|\d{1,3}(,\d{3})+)(\.\d{1,2})?\z"

# Accepted date formats in priority order, each with its exact digit layout.
DATE_FORMATS = (
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}\z"),
    ("dd/MM/yyyy", r"^\d{2}/\d{2}/\d{4}\z"),
    ("yyyyMMdd", r"^\d{8}\z"),
)

BALANCE_TYPE = "decimal(14,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the trimmed value is null or a missing-value marker."""
    t = F.lower(F.trim(_col(c)))
    return t.isNull() | t.isin(*MISSING_MARKERS)


def is_json_object(c: str | Column) -> Column:
    """True when the text is one JSON object and nothing else; false for null.

    ``json_object_keys`` alone ignores whatever follows the object and accepts single quotes. So the text must also be
    the only element of an array. An object that repeats a key is ambiguous and counts as none.
    """
    t = _col(c)
    alone = F.concat(F.lit("["), t, F.lit("]"))
    return F.coalesce(F.json_object_keys(t).isNotNull() & F.try_parse_json(alone).isNotNull() & (F.json_array_length(alone) == 1), F.lit(False))


def balance_value(c: str | Column) -> Column:
    """The balance as ``decimal(14,2)``; null when missing or invalid."""
    t = F.trim(_col(c))
    digits = F.regexp_replace(t, r"[$,]", "")
    ok = t.rlike(BALANCE_PATTERN) & ~is_missing(c)
    return F.when(ok, digits.try_cast(BALANCE_TYPE))


def balance_invalid(c: str | Column) -> Column:
    """True for a present balance that does not parse (or does not fit)."""
    return (~is_missing(c)) & balance_value(c).isNull()


def parse_date(c: str | Column) -> Column:
    """The first accepted format that matches and names a real date wins."""
    t = F.trim(_col(c))
    tries = [F.when(t.rlike(rx), F.try_to_date(t, fmt)) for fmt, rx in DATE_FORMATS]
    return F.when(~is_missing(c), F.coalesce(*tries))


def date_invalid(c: str | Column) -> Column:
    """True for a present date that no accepted format reads."""
    return (~is_missing(c)) & parse_date(c).isNull()
