"""Input audits: types and nulls, malformed texts, dropped lines and repeated keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from campaign_metrics.operators import audits as audit_ops
from campaign_metrics.sources.readers import read_raw_inputs


def profile_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each raw column's declared type, its table's row count and its null count."""
    raw = read_raw_inputs(spark, input_dir)
    tables = {
        "order_lines": raw.order_lines,
        "shoppers": raw.shoppers,
        "coupon_offers": raw.coupon_offers,
        "ad_spend_daily": raw.ad_spend_daily,
        "gst_rates": raw.gst_rates,
    }
    return reduce(DataFrame.unionByName, [audit_ops.profile_columns(df, name) for name, df in tables.items()])


def validate_raw_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw date and tax-rate texts that would make cleaning fail, with their counts."""
    raw = read_raw_inputs(spark, input_dir)
    return reduce(
        DataFrame.unionByName,
        [
            audit_ops.invalid_texts(raw.order_lines, "order_lines", "Transaction_Date", "date"),
            audit_ops.invalid_texts(raw.ad_spend_daily, "ad_spend_daily", "Date", "date"),
            audit_ops.invalid_texts(raw.gst_rates, "gst_rates", "GST", "rate"),
        ],
    )


def audit_dropped_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order lines the reports' inner joins drop, per reason."""
    raw = read_raw_inputs(spark, input_dir)
    return audit_ops.dropped_lines(raw.order_lines, raw.coupon_offers, raw.gst_rates, raw.shoppers, raw.ad_spend_daily)


def audit_duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dimension keys that occur more than once."""
    raw = read_raw_inputs(spark, input_dir)
    return audit_ops.duplicate_keys(raw.ad_spend_daily, raw.gst_rates, raw.shoppers, raw.coupon_offers)
