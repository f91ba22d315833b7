"""Normalized join and grouping keys shared by the account and order jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def account_key(ref: str | Column = "account_ref") -> Column:
    """Account reference trimmed and upper-cased; null stays null."""
    return F.upper(F.trim(_col(ref)))


def account_key_or_null(ref: str | Column = "account_ref") -> Column:
    """:func:`account_key`, with an empty key taken as missing."""
    k = account_key(ref)
    return F.when(k != "", k)


def email_key(email: str | Column = "email") -> Column:
    """E-mail trimmed and lower-cased; empty is missing (null)."""
    k = F.lower(F.trim(_col(email)))
    return F.when(k != "", k)


def coupon_key(code: str | Column = "coupon_code") -> Column:
    """Coupon code trimmed and upper-cased; null or blank is missing."""
    k = F.upper(F.trim(_col(code)))
    return F.when(k != "", k)
