"""Coupon redemption and coupon profit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_metrics.operators import baskets as basket_ops
from campaign_metrics.operators import coupons as coupon_ops
from campaign_metrics.operators import profit as profit_ops
from campaign_metrics.plans.inputs import load_clean_inputs
from campaign_metrics.sources.readers import read_input


def redemption_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of eligible lines that redeemed the coupon, per code, highest first."""
    t = load_clean_inputs(spark, input_dir)
    return coupon_ops.redemption_rate(t.sales, t.coupons)


def taxed_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Coupon-eligible, taxed lines with rounded revenue and discount and the order's line count."""
    t = load_clean_inputs(spark, input_dir)
    return profit_ops.taxed_lines(t.sales, t.coupons, t.tax).select(
        "Transaction_ID",
        "Transaction_Date_fmt",
        "Coupon_Status",
        "Coupon_Code",
        "Discount_pct",
        "Quantity",
        "Avg_Price",
        "Delivery_Charges",
        "GST_fmt",
        "transaction_line_count",
        F.col("revenue_after_discount").cast("decimal(38,1)").alias("revenue_after_discount"),
        F.col("discount_amount").cast("decimal(38,1)").alias("discount_amount"),
    )


def daily_spend_base(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every spend row with the revenue of its day's taxed coupon-eligible lines."""
    t = load_clean_inputs(spark, input_dir)
    return profit_ops.daily_spend_base(t.spend, profit_ops.taxed_base(t.sales, t.coupons, t.tax))


def allocate_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each taxed line's revenue share of each spend row of its day."""
    t = load_clean_inputs(spark, input_dir)
    taxed = profit_ops.taxed_base(t.sales, t.coupons, t.tax)
    return profit_ops.allocate_spend(taxed, t.spend).select(
        "Transaction_ID",
        "Transaction_Date_fmt",
        "Coupon_Status",
        "Coupon_Code",
        F.col("revenue_after_discount").cast("decimal(38,1)").alias("revenue_after_discount"),
        F.col("allocated_online_spend").cast("double").alias("allocated_online_spend"),
        F.col("allocated_offline_spend").cast("double").alias("allocated_offline_spend"),
    )


def line_costs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each taxed line's delivery share plus tax."""
    t = load_clean_inputs(spark, input_dir)
    costed = profit_ops.line_costs(profit_ops.taxed_lines(t.sales, t.coupons, t.tax))
    return costed.select(
        "Transaction_ID",
        "Transaction_Date_fmt",
        "Coupon_Status",
        "Coupon_Code",
        "Delivery_Charges",
        "GST_fmt",
        "transaction_line_count",
        F.col("revenue_after_discount").cast("decimal(38,1)").alias("revenue_after_discount"),
        F.col("per_row_cogs").cast("double").alias("per_row_cogs"),
    )


def coupon_profit_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Totals over redeemed lines per coupon code and discount, before profit."""
    t = load_clean_inputs(spark, input_dir)
    return profit_ops.profit_rollup(t.sales, t.coupons, t.tax, t.spend, ["Coupon_Code", "Discount_pct"])


def discount_profit_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Totals over redeemed lines per discount level, before profit."""
    t = load_clean_inputs(spark, input_dir)
    return profit_ops.profit_rollup(t.sales, t.coupons, t.tax, t.spend, ["Discount_pct"])


def coupon_profit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Net profit and margin per coupon code, percent columns as text, sorted by margin text."""
    t = load_clean_inputs(spark, input_dir)
    return profit_ops.coupon_profit(profit_ops.profit_days(t.sales, t.coupons, t.tax, t.spend))


def discount_profit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Net profit and margin per discount level, percent columns as text, sorted by margin text."""
    t = load_clean_inputs(spark, input_dir)
    return profit_ops.discount_profit(profit_ops.profit_days(t.sales, t.coupons, t.tax, t.spend))


def coupon_profit_numeric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Net profit and margin per coupon code as numbers, lowest margin first."""
    t = load_clean_inputs(spark, input_dir)
    return profit_ops.coupon_profit_numeric(profit_ops.profit_days(t.sales, t.coupons, t.tax, t.spend))


def discount_profit_numeric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Net profit and margin per discount level as numbers, lowest margin first."""
    t = load_clean_inputs(spark, input_dir)
    return profit_ops.discount_profit_numeric(profit_ops.profit_days(t.sales, t.coupons, t.tax, t.spend))


def coupon_family_margins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Range of profit margins within each coupon family."""
    return coupon_ops.coupon_family_margins(coupon_profit_numeric(spark, input_dir))


def coupon_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per code: eligible lines, redemptions, redemption rate and profit."""
    t = load_clean_inputs(spark, input_dir)
    profit = profit_ops.coupon_profit_numeric(profit_ops.profit_days(t.sales, t.coupons, t.tax, t.spend))
    return coupon_ops.coupon_scorecard(t.sales, t.coupons, profit)


def allocation_conservation_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per spend day: does the spend allocated to its lines add back up to its spend?"""
    t = load_clean_inputs(spark, input_dir)
    return profit_ops.allocation_conservation_check(t.sales, t.coupons, t.tax, t.spend)


def unallocated_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spend per year that reaches no profit report."""
    t = load_clean_inputs(spark, input_dir)
    return profit_ops.unallocated_spend(t.sales, t.coupons, t.tax, t.spend)


def delivery_share_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per order: do the delivery shares of its taxed lines add back up to the charge?"""
    t = load_clean_inputs(spark, input_dir)
    return profit_ops.delivery_share_check(t.sales, t.coupons, t.tax)


def category_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Product categories that are bought together, and how much more often than by chance."""
    return basket_ops.category_pairs(read_input(spark, input_dir, "order_lines"))
