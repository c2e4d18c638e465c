"""Line revenue after coupon discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_metrics.functions.money import (
    cent,
    discount_amount,
    gross_amount,
    is_redeemed,
    revenue_after_discount,
)
from campaign_metrics.operators.eligibility import category_offer_totals
from campaign_metrics.operators.joins import bounded_broadcast


def price_lines(lines: DataFrame, round_to: int | None = None) -> DataFrame:
    """Add ``revenue_after_discount`` and ``discount_amount`` to coupon-eligible lines.

    A line whose ``Coupon_Status`` is exactly ``Used`` gets ``Discount_pct``
    percent off its gross; any other line pays full price. Values are exact;
    with ``round_to`` each is rounded half away from zero, independently.
    """
    price, qty, pct, status = (F.col(c) for c in ("Avg_Price", "Quantity", "Discount_pct", "Coupon_Status"))
    revenue = revenue_after_discount(price, qty, pct, status)
    discount = discount_amount(price, qty, pct, status)
    if round_to is not None:
        revenue, discount = F.round(revenue, round_to), F.round(discount, round_to)
    return lines.withColumns({"revenue_after_discount": revenue, "discount_amount": discount})


def price_lines_over_category_offers(sales: DataFrame, coupons: DataFrame) -> DataFrame:
    """Cleaned lines with ``revenue_after_discount`` summed over every offer of their category.

    This is the revenue a line contributes when it is paired with each offer of
    its category whatever the month (up to twelve pairings), computed with one
    row per line. Lines of a category without offers drop out.
    """
    totals = bounded_broadcast(category_offer_totals(coupons), witness=coupons)
    gross = gross_amount(F.col("Avg_Price"), F.col("Quantity"))
    # Narrow counts keep both branches at scale 4, so neither is rounded to cents.
    offers, pct_total = F.col("offer_count").cast("int"), F.col("pct_total").cast("int")
    revenue = F.when(
        is_redeemed(F.col("Coupon_Status")),
        gross * offers - gross * pct_total * cent(),
    ).otherwise(gross * offers)
    return sales.join(totals, ["Product_Category"], "inner").withColumn("revenue_after_discount", revenue)


def revenue_by(priced: DataFrame, keys: list) -> DataFrame:
    """Sum of ``revenue_after_discount`` per group, nulls skipped."""
    return priced.groupBy(*keys).agg(F.sum("revenue_after_discount").alias("revenue"))
