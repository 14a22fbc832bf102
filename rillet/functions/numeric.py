"""Exact money, rounded means, temperature conversion and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(amount: str | Column, precision: int = 12) -> Column:
    """A 32-bit or 64-bit float amount rounded half away from zero to 2 decimals.

    The float is widened to a decimal with 18 fractional digits first, so the
    rounding sees the stored value and not a binary approximation of it.
    """
    return F.round(_col(amount).cast("decimal(38,18)"), 2).cast(f"decimal({precision},2)")


def exact_mean(total: str | Column, count: str | Column, digits: int = 2, precision: int = 12) -> Column:
    """total / count as an exact decimal rounded half away from zero; null when count is 0."""
    quotient = _col(total).cast("decimal(20,0)") / _col(count).cast("decimal(20,0)")
    return F.when(_col(count) > 0, F.round(quotient, digits).cast(f"decimal({precision},{digits})"))


def to_fahrenheit(tenths_celsius: str | Column, digits: int = 2) -> Column:
    """Tenths of a degree Celsius as t * 0.1 * 9 / 5 + 32, rounded half away from zero."""
    t = _col(tenths_celsius).cast("double")
    return F.round(t * F.lit(0.1) * F.lit(9.0) / F.lit(5.0) + F.lit(32.0), digits)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, or 0 when the denominator is 0 or null."""
    den = _col(denominator).cast("double")
    return F.when(den != 0, _col(numerator).cast("double") / den).otherwise(F.lit(0.0))


def money_text(amount: str | Column) -> Column:
    """A decimal(_, 2) amount as plain text: two decimals, leading minus, no separators."""
    return _col(amount).cast("decimal(38,2)").cast("string")
