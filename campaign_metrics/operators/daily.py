"""Reports that share a day's ad spend by the revenue of that day.

Lines are first summed per day (and customer), so spend, which has one row per
day, never meets single lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_metrics.functions.dates import month_name
from campaign_metrics.functions.segments import tenure_segment
from campaign_metrics.operators.eligibility import attach_coupons
from campaign_metrics.operators.pricing import price_lines
from campaign_metrics.operators.profit import line_parts, redeemed_days, sum_days, taxed_base
from campaign_metrics.operators.spend import spend_by_day


def _revenue_by(sales: DataFrame, coupons: DataFrame, *keys: str) -> DataFrame:
    """Exact revenue of coupon-eligible lines per ``keys`` and ``day``; a null revenue adds nothing."""
    priced = price_lines(attach_coupons(sales, coupons))
    revenue = F.coalesce(F.sum("revenue_after_discount"), F.lit(0)).cast("decimal(28,4)")
    return priced.groupBy(*keys, F.col("Transaction_Date_fmt").alias("day")).agg(revenue.alias("revenue"))


def _spend_days(spend: DataFrame) -> DataFrame:
    """Both channels' spend per ``day``, null amounts as 0."""
    return spend_by_day(spend).select(
        F.col("Date_fmt").alias("day"),
        F.coalesce("online_total", F.lit(0)).cast("decimal(20,2)").alias("online"),
        F.coalesce("offline_total", F.lit(0)).cast("decimal(20,2)").alias("offline"),
    )


def coupon_roas(sales: DataFrame, coupons: DataFrame, tax: DataFrame, spend: DataFrame) -> DataFrame:
    """Return on ad spend per coupon code: redeemed lines' revenue over their share of each day's spend.

    Lines and spend are those of the profit reports, so ``revenue`` equals the
    revenue there. ``roas`` is null for a code that no spend fell on.
    """
    # Costs, and so the line counts of orders, play no part here.
    parts = line_parts(taxed_base(sales, coupons, tax), ["Coupon_Code"])
    totals = sum_days(redeemed_days(parts, spend, ["Coupon_Code"]), ["Coupon_Code"])
    online, offline = (F.coalesce(F.col(c), F.lit(0)).cast("double") for c in ("online_exact", "offline_exact"))
    revenue, both = F.col("total_revenue_after_discount"), online + offline
    return totals.select(
        "Coupon_Code",
        revenue.alias("revenue"),
        online.alias("online_spend"),
        offline.alias("offline_spend"),
        F.when(both != 0, revenue.cast("double") / both).alias("roas"),
    )


def segment_roas(sales: DataFrame, coupons: DataFrame, shoppers: DataFrame, spend: DataFrame) -> DataFrame:
    """Return on ad spend per tenure segment, gender and year, a day's spend shared by the day's revenue.

    Spend of days without revenue falls on nobody. ``roas`` is null where no spend was received.
    """
    segments = shoppers.select("CustomerID", tenure_segment(F.col("Tenure_Months")).alias("tenure_segment"), "Gender")
    per_day = (
        _revenue_by(sales, coupons, "CustomerID")
        .join(segments, "CustomerID")
        .groupBy("tenure_segment", "Gender", "day")
        .agg(F.sum("revenue").alias("revenue"))
    )
    share = F.col("revenue").cast("double") / F.col("day_revenue").cast("double")
    received = F.when(F.col("day_revenue") > 0, (F.col("online") + F.col("offline")).cast("double") * share)
    totals = (
        per_day.withColumn("day_revenue", F.sum("revenue").over(Window.partitionBy("day")))
        .join(_spend_days(spend), "day", "left")
        .groupBy("tenure_segment", "Gender", F.year("day").alias("Year"))
        .agg(
            F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
            F.coalesce(F.sum(received), F.lit(0.0)).alias("ad_spend"),
        )
    )
    return totals.withColumn("roas", F.when(F.col("ad_spend") != 0, F.col("revenue").cast("double") / F.col("ad_spend")))


def channel_revenue_share(sales: DataFrame, coupons: DataFrame, spend: DataFrame) -> DataFrame:
    """Each month's revenue by the channel that more was spent on that day, all years merged.

    This describes the mix of days; it doesn't tell which channel won an order.
    """
    days = _revenue_by(sales, coupons).join(_spend_days(spend), "day", "left")
    lead = F.coalesce(F.signum(F.col("online") - F.col("offline")), F.lit(0))
    total = lambda side: F.coalesce(F.sum(F.when(lead == side, F.col("revenue"))), F.lit(0)).cast("decimal(38,4)")
    months = days.groupBy(month_name(F.col("day")).alias("Month")).agg(
        total(1).alias("online_revenue"),
        total(-1).alias("offline_revenue"),
        total(0).alias("other_revenue"),
        F.sum("revenue").cast("double").alias("all_revenue"),
    )
    share = lambda c: F.when(F.col("all_revenue") != 0, F.col(c).cast("double") / F.col("all_revenue"))
    return months.withColumns(
        {"online_share": share("online_revenue"), "offline_share": share("offline_revenue")}
    ).drop("all_revenue")
