"""Setting malformed rows aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_metrics.functions.dates import mdy_is_valid
from campaign_metrics.functions.rates import rate_is_valid

# Per input: the text that cleaning parses, and whether it can.
CHECKS = {
    "order_lines": ("Transaction_Date", mdy_is_valid),
    "ad_spend_daily": ("Date", mdy_is_valid),
    "gst_rates": ("GST", rate_is_valid),
}


def _is_valid(table: str) -> Column:
    column, check = CHECKS[table]
    return check(F.col(column))


def accepted(rows: DataFrame, table: str) -> DataFrame:
    """The rows of an input that cleaning can parse, unchanged."""
    return rows.where(_is_valid(table))


def quarantined(rows: DataFrame, table: str) -> DataFrame:
    """All other rows, with their values as they are and the ``reason``."""
    column = CHECKS[table][0]
    reason = F.concat(F.lit(f"malformed {column}: '"), F.col(column), F.lit("'"))
    return rows.where(~_is_valid(table)).withColumn("reason", reason)
