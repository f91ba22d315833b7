"""Money expressions for order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_net(qty: str = "qty", price: str = "unit_price", discount: str = "discount_pct") -> Column:
    """Net line value ``qty * unit_price * (1 - discount)``; a null discount is none."""
    return F.col(qty) * F.col(price) * (F.lit(1.0) - F.coalesce(F.col(discount), F.lit(0.0)))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when the denominator is null or zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))
