"""Cleaning jobs: parse the raw inputs and publish the derived tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_metrics.operators.cleaning import clean_sales, clean_spend, clean_tax, segment_customers
from campaign_metrics.plans.inputs import output_root
from campaign_metrics.sources.readers import read_input
from campaign_metrics.sources.sinks import publish_session_table, publish_table, publish_tables

# Names of the derived tables the cleaning stage publishes.
SALES_TABLE = "online_sales_fmt"
SPEND_TABLE = "marketing_spend_fmt"
TAX_TABLE = "tax_amount_fmt"
CUSTOMERS_TABLE = "customers_segmented"


def clean_order_lines(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Parse order dates and publish ``online_sales_fmt``; a malformed date fails the job."""
    cleaned = clean_sales(read_input(spark, input_dir, "order_lines"))
    return publish_table(cleaned, output_root(spark, input_dir, root), SALES_TABLE)


def clean_ad_spend(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Parse spend dates and publish ``marketing_spend_fmt``; a malformed date fails the job."""
    cleaned = clean_spend(read_input(spark, input_dir, "ad_spend_daily"))
    return publish_table(cleaned, output_root(spark, input_dir, root), SPEND_TABLE)


def clean_gst_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Turn tax-rate text into whole numbers as the session table ``tax_amount_fmt``."""
    return publish_session_table(clean_tax(read_input(spark, input_dir, "gst_rates")), TAX_TABLE)


def segment_shoppers(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Label customers by tenure and publish ``customers_segmented``."""
    segmented = segment_customers(read_input(spark, input_dir, "shoppers"))
    return publish_table(segmented, output_root(spark, input_dir, root), CUSTOMERS_TABLE)


def rebuild_derived_tables(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild all four derived tables and report each one's row count.

    A malformed value in any input fails the job before the first table is
    replaced. Every table is replaced as a whole, so a rerun after an
    interrupted run gives the same tables. The row counts are read back from
    what was written.
    """
    cleaned = {
        SALES_TABLE: clean_sales(read_input(spark, input_dir, "order_lines")),
        SPEND_TABLE: clean_spend(read_input(spark, input_dir, "ad_spend_daily")),
        CUSTOMERS_TABLE: segment_customers(read_input(spark, input_dir, "shoppers")),
    }
    tax = clean_gst_rates(spark, input_dir)
    published = publish_tables(cleaned, output_root(spark, input_dir, root))
    order = (SALES_TABLE, SPEND_TABLE, TAX_TABLE, CUSTOMERS_TABLE)
    tables = {name: published.get(name, tax) for name in order}
    sizes = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, sizes)
