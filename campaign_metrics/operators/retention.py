"""Whether customers come back after their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_metrics.functions.money import is_redeemed
from campaign_metrics.operators.cleaning import dated_sales
from campaign_metrics.operators.eligibility import attach_coupons


def coupon_cohort_retention(sales: DataFrame, coupons: DataFrame, customers: DataFrame) -> DataFrame:
    """Active customers per month after their first one, for customers won with and without a coupon.

    A customer's lines are first reduced to their first day, whether a coupon was redeemed on it, and the months with
    a line, so one shuffle carries all lines and a customer with very many of them is one small row.
    """
    lines = attach_coupons(dated_sales(sales), coupons, how="left")
    full_price = ~(is_redeemed(F.col("Coupon_Status")) & F.col("Coupon_Code").isNotNull())
    month = lambda day: F.trunc(day, "month")
    per_customer = lines.groupBy("CustomerID").agg(
        F.min(F.struct(F.col("Transaction_Date_fmt").alias("day"), full_price.alias("full_price"))).alias("first"),
        F.collect_set(month("Transaction_Date_fmt")).alias("months"),
    )
    active = per_customer.join(customers.select("CustomerID"), ["CustomerID"], "inner").select(
        month("first.day").alias("cohort_month"),
        (~F.col("first.full_price")).alias("won_with_coupon"),
        F.explode("months").alias("month"),
    )
    start = F.col("cohort_month")
    since = (F.year("month") - F.year(start)) * 12 + F.month("month") - F.month(start)
    counts = active.groupBy("cohort_month", "won_with_coupon", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # Everybody is active in their first month.
    cohort = Window.partitionBy("cohort_month", "won_with_coupon")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(cohort)
    return counts.select(
        "cohort_month",
        "won_with_coupon",
        "months_since",
        size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / size).alias("retention"),
    )
