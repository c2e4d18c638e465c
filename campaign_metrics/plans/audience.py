"""Remarketing audience and customer-base jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_metrics.operators import audience as audience_ops
from campaign_metrics.operators import redemption as redemption_ops
from campaign_metrics.operators import retention as retention_ops
from campaign_metrics.plans.inputs import load_clean_inputs, output_root
from campaign_metrics.sources.sinks import publish_table


def remarketing_audience(spark: SparkSession, input_dir: str) -> DataFrame:
    """Known customers who skipped an available coupon at least once."""
    t = load_clean_inputs(spark, input_dir)
    return audience_ops.remarketing_audience(t.sales, t.coupons, t.customers)


def never_redeemed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audience members who never redeemed any coupon available to them."""
    t = load_clean_inputs(spark, input_dir)
    return audience_ops.never_redeemed(t.sales, t.coupons, t.customers)


def audience_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number of customers on the remarketing list."""
    return audience_ops.audience_size(remarketing_audience(spark, input_dir))


def approx_audience_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimated number of customers on the remarketing list."""
    return audience_ops.approximate_audience_size(remarketing_audience(spark, input_dir))


def audience_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """The remarketing list with each customer's attributes and tenure segment."""
    t = load_clean_inputs(spark, input_dir)
    audience = audience_ops.remarketing_audience(t.sales, t.coupons, t.customers)
    return audience_ops.audience_profile(audience, t.customers)


def audience_by_location(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remarketing list size per location and tenure segment."""
    return audience_ops.audience_by_location(audience_profile(spark, input_dir))


def customer_coupon_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per known customer: eligible, redeemed and skipped lines, first and last day."""
    t = load_clean_inputs(spark, input_dir)
    return audience_ops.customer_coupon_history(t.sales, t.coupons, t.customers)


def segment_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customers per tenure segment, gender and location."""
    return audience_ops.segment_counts(load_clean_inputs(spark, input_dir).customers)


def remarketing_offers(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Choose each audience member's coupon for the coming month and publish the mailing list."""
    t = load_clean_inputs(spark, input_dir)
    offers = audience_ops.remarketing_offers(t.sales, t.coupons, t.customers)
    return publish_table(offers, output_root(spark, input_dir, root), "remarketing_offers")


def redemption_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each customer's chance of redeeming an available coupon in the latest month, learned from earlier ones."""
    t = load_clean_inputs(spark, input_dir)
    return redemption_ops.redemption_scores(t.sales, t.coupons, t.customers)


def coupon_cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many customers come back, month by month, of those won with a coupon and of those who paid full price."""
    t = load_clean_inputs(spark, input_dir)
    return retention_ops.coupon_cohort_retention(t.sales, t.coupons, t.customers)
