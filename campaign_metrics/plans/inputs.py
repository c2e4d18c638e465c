"""Reading and cleaning the inputs for a job."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from campaign_metrics.operators.cleaning import clean_sales, clean_spend, clean_tax
from campaign_metrics.sources.readers import read_raw_inputs
from campaign_metrics.sources.sinks import shared_folder


@dataclass(frozen=True)
class CleanInputs:
    """Cleaned sales, spend and tax tables plus the coupon and shopper tables as read."""

    sales: DataFrame
    coupons: DataFrame
    spend: DataFrame
    tax: DataFrame
    customers: DataFrame


def load_clean_inputs(spark: SparkSession, input_dir: str) -> CleanInputs:
    """Read the five inputs from ``input_dir`` and clean them, lazily."""
    raw = read_raw_inputs(spark, input_dir)
    return CleanInputs(
        sales=clean_sales(raw.order_lines),
        coupons=raw.coupon_offers,
        spend=clean_spend(raw.ad_spend_daily),
        tax=clean_tax(raw.gst_rates),
        customers=raw.shoppers,
    )


def output_root(spark: SparkSession, input_dir: str, root: str | None = None) -> str:
    """Where jobs over ``input_dir`` publish tables: one folder per input folder under the shared root."""
    base = root if root is not None else shared_folder(spark)
    digest = hashlib.sha1(os.path.abspath(input_dir).encode()).hexdigest()[:12]
    return os.path.join(base, "campaign_metrics", digest)
