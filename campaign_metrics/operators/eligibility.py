"""Pairing order lines with the coupon offers that apply to them.

An offer names a category and a month of the year (no year), and applies in
that month of every year. Category text is matched exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_metrics.functions.dates import month_number_of_name
from campaign_metrics.operators.cleaning import restate_known_dates
from campaign_metrics.operators.joins import bounded_broadcast

OFFER_COLUMNS = ["Month", "Product_Category", "Coupon_Code", "Discount_pct"]


def attach_coupons(sales: DataFrame, coupons: DataFrame, how: str = "inner") -> DataFrame:
    """Join cleaned lines with the offer for their category and month name.

    Lines with a null date, or whose category has no offer that month, drop out.
    With ``how="left"``, for lines that all have a date, those without an offer
    stay and have a null code and discount.
    The offer table is small and fixed in size, so it is broadcast once its
    size has been checked, and the join runs map-side with no shuffle.

    The lines' month name is derived from their month number, so matching the
    offer's month name is matching its month number. The lines' side of the
    key is never null (a line without a date gets 0, which no offer has):
    otherwise the planner would add a not-null filter on the derived month
    and parse every date twice, once for the filter and once for the column.
    """
    offers = bounded_broadcast(
        coupons.select(
            F.col("Product_Category").alias("_offer_category"),
            month_number_of_name(F.col("Month")).alias("_offer_month"),
            "Coupon_Code",
            "Discount_pct",
        )
    )
    line_month = F.coalesce(F.col("Month_Num"), F.lit(0))
    joined = sales.join(
        offers,
        (F.col("Product_Category") == F.col("_offer_category")) & (line_month == F.col("_offer_month")),
        how,
    )
    # Every joined line has a date (a dateless line's key 0 matches no offer).
    rest = [c for c in sales.columns if c not in ("Product_Category", "Month")]
    return restate_known_dates(joined.select("Product_Category", "Month", *rest, "Coupon_Code", "Discount_pct"))


def attach_coupons_by_category(sales: DataFrame, coupons: DataFrame) -> DataFrame:
    """Inner join of cleaned lines with every offer of their category, in any month.

    A line typically meets twelve offers. The offer's own month is kept as
    ``offer_month``; ``Month`` stays the line's month.
    """
    offers = bounded_broadcast(
        coupons.select(
            F.col("Month").alias("offer_month"), "Product_Category", "Coupon_Code", "Discount_pct"
        )
    )
    return sales.join(offers, ["Product_Category"], "inner")


def category_offer_totals(coupons: DataFrame) -> DataFrame:
    """Per category: the number of offers and the sum of their discount percentages.

    Summing a line's revenue over all offers of its category equals
    ``gross * offer_count`` for a line that pays full price and
    ``gross * offer_count - gross * pct_total / 100`` for a redeemed one, so the
    category-wide pairing can be priced without multiplying lines by twelve.
    """
    return coupons.groupBy("Product_Category").agg(
        F.count(F.lit(1)).alias("offer_count"), F.sum("Discount_pct").alias("pct_total")
    )
