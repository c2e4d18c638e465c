"""Exact decimal arithmetic for prices, discounts and ratios.

Money is ``decimal(12,2)``. Line amounts are computed exactly (at most four
decimals) by multiplying with the decimal 0.01 rather than dividing by 100.
Ratios narrow their operands before dividing, so that Spark's decimal division
keeps at least 12 fractional digits before the final half-away-from-zero
rounding; a float never enters the arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

REDEEMED = "Used"  # the only status text that means the coupon was applied


def cent() -> Column:
    """The decimal 0.01; multiplying by it keeps decimal arithmetic exact."""
    return F.lit(Decimal("0.01"))


def zero() -> Column:
    """A decimal zero."""
    return F.lit(Decimal("0"))


def is_redeemed(status: Column) -> Column:
    """True only for the exact status text ``Used``; variants and null are not redemptions."""
    return F.coalesce(status == F.lit(REDEEMED), F.lit(False))


def gross_amount(price: Column, quantity: Column) -> Column:
    """Price times quantity, exact."""
    return price * quantity


def discount_amount(price: Column, quantity: Column, pct: Column, status: Column) -> Column:
    """Discount of a line: gross times pct/100 when redeemed, else 0."""
    return F.when(is_redeemed(status), gross_amount(price, quantity) * pct * cent()).otherwise(zero())


def revenue_after_discount(price: Column, quantity: Column, pct: Column, status: Column) -> Column:
    """Revenue of a line: gross less its discount, exact."""
    return gross_amount(price, quantity) - discount_amount(price, quantity, pct, status)


def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals)."""
    return F.round(value, places)


def exact_ratio(numerator: Column, denominator: Column, places: int, num_scale: int = 4, den_scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Operands are narrowed to ``decimal(24, num_scale)`` and ``decimal(20, den_scale)``
    so the quotient keeps at least 14 fractional digits before rounding.
    """
    num = numerator.cast(f"decimal(24,{num_scale})")
    den = denominator.cast(f"decimal(20,{den_scale})")
    return F.round(num / den, places)


def nonzero_divisor(divisor: Column, what: str) -> Column:
    """The divisor itself, failing the job when it is zero."""
    return F.when(divisor == 0, F.raise_error(F.lit(f"zero {what}"))).otherwise(divisor)


def as_percent_text(value: Column) -> Column:
    """A number followed by ``%``; a null number gives ``%`` alone."""
    return F.concat_ws("", value.cast("string"), F.lit("%"))
