"""Revenue, spend, order and return-on-ad-spend jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_metrics.operators import orders as order_ops
from campaign_metrics.operators import roas as roas_ops
from campaign_metrics.operators import spend as spend_ops
from campaign_metrics.operators.eligibility import attach_coupons, attach_coupons_by_category
from campaign_metrics.operators.pricing import price_lines
from campaign_metrics.plans.inputs import load_clean_inputs

LINE_COLUMNS = ["CustomerID", "Transaction_ID", "Transaction_Date_fmt", "Month", "Product_Category"]


def eligible_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order lines paired with the coupon offered for their category in their month."""
    t = load_clean_inputs(spark, input_dir)
    return attach_coupons(t.sales, t.coupons).select(
        *LINE_COLUMNS,
        "Quantity",
        "Avg_Price",
        "Delivery_Charges",
        "Coupon_Status",
        "Coupon_Code",
        "Discount_pct",
    )


def eligible_lines_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order lines paired with every offer of their category, whatever the month."""
    t = load_clean_inputs(spark, input_dir)
    return attach_coupons_by_category(t.sales, t.coupons).select(
        *LINE_COLUMNS, "Quantity", "Avg_Price", "Coupon_Status", "offer_month", "Coupon_Code", "Discount_pct"
    )


def priced_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Coupon-eligible lines with exact revenue after discount and discount amount."""
    t = load_clean_inputs(spark, input_dir)
    return price_lines(attach_coupons(t.sales, t.coupons)).select(
        "Transaction_ID",
        "CustomerID",
        "Transaction_Date_fmt",
        "Product_Category",
        "Coupon_Status",
        "Coupon_Code",
        "Discount_pct",
        F.col("revenue_after_discount").cast("decimal(38,4)").alias("revenue_after_discount"),
        F.col("discount_amount").cast("decimal(38,4)").alias("discount_amount"),
    )


def revenue_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact discounted coupon-eligible revenue per month of the year."""
    t = load_clean_inputs(spark, input_dir)
    return roas_ops.revenue_by_month(t.sales, t.coupons)


def revenue_by_year_location(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact discounted coupon-eligible revenue and line count per year and location."""
    t = load_clean_inputs(spark, input_dir)
    return roas_ops.revenue_by_year_location(t.sales, t.coupons, t.customers, match_month=True)


def monthly_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Offline and online spend per month of the year."""
    return spend_ops.monthly_spend(load_clean_inputs(spark, input_dir).spend)


def annual_spend_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each year's spend divided evenly over the five locations."""
    return spend_ops.annual_spend_share(load_clean_inputs(spark, input_dir).spend)


def monthly_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct orders per month of the year."""
    return order_ops.monthly_orders(load_clean_inputs(spark, input_dir).sales)


def approx_monthly_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimated distinct orders per month of the year (HyperLogLog++)."""
    return order_ops.monthly_orders(load_clean_inputs(spark, input_dir).sales, approximate=True)


def coupon_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Redeemed and total eligible lines per coupon code."""
    t = load_clean_inputs(spark, input_dir)
    return order_ops.coupon_usage(attach_coupons(t.sales, t.coupons))


def order_status_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per order, customer and status of known customers' eligible lines: id and status counts."""
    t = load_clean_inputs(spark, input_dir)
    return order_ops.order_status_counts(attach_coupons(t.sales, t.coupons), t.customers)


def monthly_roas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return on ad spend per month of the year and channel, in month order."""
    t = load_clean_inputs(spark, input_dir)
    return roas_ops.monthly_roas(t.sales, t.coupons, t.spend)


def location_roas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Yearly ROAS per location, each line paired with every offer of its category."""
    t = load_clean_inputs(spark, input_dir)
    return roas_ops.location_roas(t.sales, t.coupons, t.customers, t.spend, match_month=False)


def location_roas_matched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Yearly ROAS per location, each line priced by its own month's offer."""
    t = load_clean_inputs(spark, input_dir)
    return roas_ops.location_roas(t.sales, t.coupons, t.customers, t.spend, match_month=True)


def location_extremes(spark: SparkSession, input_dir: str) -> DataFrame:
    """The two best and two worst locations per year by yearly ROAS."""
    return roas_ops.location_extremes(location_roas(spark, input_dir), k=2)


def segment_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct buyers and revenue per tenure segment, gender and year, offers paired by category."""
    t = load_clean_inputs(spark, input_dir)
    return roas_ops.segment_revenue(t.sales, t.coupons, t.customers, match_month=False)


def segment_revenue_matched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct buyers and revenue per tenure segment, gender and year, offers matched by month."""
    t = load_clean_inputs(spark, input_dir)
    return roas_ops.segment_revenue(t.sales, t.coupons, t.customers, match_month=True)


def approx_segment_buyers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimated distinct buyers and exact revenue per segment, gender and year, offers matched by month."""
    t = load_clean_inputs(spark, input_dir)
    return roas_ops.segment_revenue(t.sales, t.coupons, t.customers, match_month=True, approximate=True)


def approx_location_buyers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimated distinct buying customers per year and location."""
    t = load_clean_inputs(spark, input_dir)
    return roas_ops.location_buyers(t.sales, t.coupons, t.customers)


def cost_per_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spend per order per month of the year: offline truncated, online rounded to cents."""
    t = load_clean_inputs(spark, input_dir)
    return roas_ops.cost_per_order(t.sales, t.spend)


def cost_per_order_exact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spend per order per month of the year, both channels rounded to cents."""
    t = load_clean_inputs(spark, input_dir)
    return roas_ops.cost_per_order(t.sales, t.spend, exact=True)


def monthly_efficiency(spark: SparkSession, input_dir: str) -> DataFrame:
    """ROAS and cost per order per channel and calendar month, years kept apart."""
    t = load_clean_inputs(spark, input_dir)
    return roas_ops.monthly_efficiency(t.sales, t.coupons, t.spend)
