"""Remarketing audiences: known customers who passed up an available coupon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_metrics.functions.dates import MONTH_ABBREVIATIONS
from campaign_metrics.functions.money import is_redeemed
from campaign_metrics.functions.segments import tenure_segment
from campaign_metrics.functions.sketches import approx_distinct
from campaign_metrics.operators.eligibility import attach_coupons
from campaign_metrics.operators.joins import bounded_broadcast


def _skipped(status: F.Column, order_id: F.Column) -> F.Column:
    """A line that offered a coupon the buyer did not redeem: id and status known, status not ``Used``."""
    return order_id.isNotNull() & status.isNotNull() & ~is_redeemed(status)


def customer_coupon_history(sales: DataFrame, coupons: DataFrame, customers: DataFrame) -> DataFrame:
    """Per known customer with coupon-eligible lines: eligible, redeemed and skipped lines, first and last day.

    Lines are aggregated per customer before they meet the customer table, so
    even a customer holding a large share of all lines becomes one row per task
    before the shuffle.
    """
    eligible = attach_coupons(sales, coupons)
    status, order_id = F.col("Coupon_Status"), F.col("Transaction_ID")
    per_customer = eligible.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("eligible_lines"),
        F.count_if(is_redeemed(status)).alias("used_lines"),
        F.count_if(_skipped(status, order_id)).alias("skipped_lines"),
        F.min("Transaction_Date_fmt").alias("first_date"),
        F.max("Transaction_Date_fmt").alias("last_date"),
    )
    # Customer ids are unique in the shopper table, so an inner join keeps one row per customer.
    return per_customer.join(customers.select("CustomerID"), ["CustomerID"], "inner")


def remarketing_audience(sales: DataFrame, coupons: DataFrame, customers: DataFrame) -> DataFrame:
    """Known customers with at least one coupon-eligible line they did not redeem."""
    history = customer_coupon_history(sales, coupons, customers)
    return history.where(F.col("skipped_lines") > 0).select("CustomerID")


def never_redeemed(sales: DataFrame, coupons: DataFrame, customers: DataFrame) -> DataFrame:
    """Audience members with no redeemed eligible line at all."""
    history = customer_coupon_history(sales, coupons, customers)
    return history.where((F.col("skipped_lines") > 0) & (F.col("used_lines") == 0)).select("CustomerID")


def audience_size(audience: DataFrame) -> DataFrame:
    """One row: the number of customers on a list (0 for an empty list)."""
    return audience.agg(F.count(F.lit(1)).alias("customer_count"))


def approximate_audience_size(audience: DataFrame) -> DataFrame:
    """One row: a HyperLogLog sketch estimate of the number of distinct customers on a list."""
    return audience.agg(approx_distinct("CustomerID").alias("customer_count"))


def audience_profile(audience: DataFrame, customers: DataFrame) -> DataFrame:
    """Shopper rows of the audience with their tenure segment."""
    return customers.join(audience, ["CustomerID"], "left_semi").withColumn(
        "tenure_segment", tenure_segment(F.col("Tenure_Months"))
    )


def audience_by_location(profile: DataFrame) -> DataFrame:
    """Audience size per (location, tenure segment)."""
    return profile.groupBy("Location", "tenure_segment").agg(
        F.count_distinct("CustomerID").alias("customer_count")
    )


def segment_counts(customers: DataFrame) -> DataFrame:
    """Customers per (tenure segment, gender, location), text kept as stored."""
    return (
        customers.withColumn("tenure_segment", tenure_segment(F.col("Tenure_Months")))
        .groupBy("tenure_segment", "Gender", "Location")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )


def remarketing_offers(sales: DataFrame, coupons: DataFrame, customers: DataFrame) -> DataFrame:
    """The coupon to send each audience member in the month after the latest order.

    It is for the category, among those with an offer in that month, of which the customer has bought most lines;
    then the higher discount and the first name decide. Lines are counted per customer and category before any of
    them is compared. Customers who bought no such category keep a row without an offer.
    """
    audience = remarketing_audience(sales, coupons, customers)
    latest = sales.agg(F.max("Transaction_Date_fmt")).first()[0]
    month = MONTH_ABBREVIATIONS[latest.month % 12] if latest else None
    offers = bounded_broadcast(coupons.where(F.col("Month") == F.lit(month)).drop("Month").distinct())
    keys = ["CustomerID", "Product_Category", "Coupon_Code", "Discount_pct"]
    bought = sales.select("CustomerID", "Product_Category").join(offers, ["Product_Category"])
    counts = bought.groupBy(*keys).agg(F.count(F.lit(1)).alias("line_count"))
    order = F.struct(-F.col("line_count"), -F.col("Discount_pct"), "Product_Category")
    best = counts.groupBy("CustomerID").agg(F.min_by(F.struct(*keys[1:], "line_count"), order).alias("best"))
    return audience.join(best, ["CustomerID"], "left").select(
        "CustomerID",
        F.lit(month).cast("string").alias("Month"),
        *[f"best.{c}" for c in keys[1:]],
        F.coalesce("best.line_count", F.lit(0)).alias("line_count"),
    )
