"""Jobs that share each day's ad spend by revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_metrics.operators import daily as daily_ops
from campaign_metrics.operators import spend_effect as effect_ops
from campaign_metrics.plans.inputs import load_clean_inputs


def coupon_roas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return on ad spend per coupon code over redeemed lines."""
    t = load_clean_inputs(spark, input_dir)
    return daily_ops.coupon_roas(t.sales, t.coupons, t.tax, t.spend)


def segment_roas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Yearly return on ad spend per tenure segment and gender."""
    t = load_clean_inputs(spark, input_dir)
    return daily_ops.segment_roas(t.sales, t.coupons, t.customers, t.spend)


def channel_revenue_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly revenue split between days that favoured online and days that favoured offline ads."""
    t = load_clean_inputs(spark, input_dir)
    return daily_ops.channel_revenue_share(t.sales, t.coupons, t.spend)


def channel_spend_effect(spark: SparkSession, input_dir: str) -> DataFrame:
    """How much a day's revenue rises per unit of online and of offline ad spend."""
    t = load_clean_inputs(spark, input_dir)
    return effect_ops.spend_effects(effect_ops.daily_observations(t.sales, t.coupons, t.spend))
