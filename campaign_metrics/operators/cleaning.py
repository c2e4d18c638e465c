"""Cleaning of the raw inputs.

Each function adds parsed columns and keeps every input row and value as it
was: no row is filtered, deduplicated or trimmed. A malformed date or tax rate
fails the job rather than turning silently into a null.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_metrics.functions.dates import month_name, parse_mdy_strict
from campaign_metrics.functions.rates import parse_rate_strict
from campaign_metrics.functions.segments import tenure_segment


def clean_sales(order_lines: DataFrame) -> DataFrame:
    """Add ``Transaction_Date_fmt`` (date), ``Month`` (``Jan``..``Dec``) and ``Month_Num``."""
    dated = order_lines.withColumn(
        "Transaction_Date_fmt", parse_mdy_strict(F.col("Transaction_Date"), "order date")
    )
    return dated.withColumns(
        {
            "Month": month_name(F.col("Transaction_Date_fmt")),
            "Month_Num": F.month("Transaction_Date_fmt"),
        }
    )


def clean_spend(ad_spend: DataFrame) -> DataFrame:
    """Add the parsed spend day ``Date_fmt``."""
    return ad_spend.withColumn("Date_fmt", parse_mdy_strict(F.col("Date"), "spend date"))


def clean_tax(gst_rates: DataFrame) -> DataFrame:
    """Keep the category and turn its rate text into the whole number ``GST_fmt``."""
    return gst_rates.select("Product_Category", parse_rate_strict(F.col("GST")).alias("GST_fmt"))


def segment_customers(shoppers: DataFrame) -> DataFrame:
    """Add ``tenure_segment``: New, Established or Loyal."""
    return shoppers.withColumn("tenure_segment", tenure_segment(F.col("Tenure_Months")))


# Stand-in for a missing line date in a branch that is never taken.
NEVER_USED_DATE = datetime.date(1970, 1, 1)


def restate_known_dates(lines: DataFrame) -> DataFrame:
    """Cleaned lines known to have a date, with their date columns marked never null.

    The coalesces never take effect. They tell the planner that the columns
    cannot be null, so it adds no not-null filters for later joins on year or
    month; such filters would be pushed down to the scan, where each parses
    the date text once more.
    """
    return lines.withColumns(
        {
            "Transaction_Date_fmt": F.coalesce(F.col("Transaction_Date_fmt"), F.lit(NEVER_USED_DATE)),
            "Month": F.coalesce(F.col("Month"), F.lit("")),
            "Month_Num": F.coalesce(F.col("Month_Num"), F.lit(0)),
        }
    )


def dated_sales(sales: DataFrame) -> DataFrame:
    """Cleaned lines that have a date.

    A cleaned line's date is null exactly when its date text is null (a
    malformed text fails the job), so the cheap test on the text selects them
    and reaches the parquet scan as a pushed filter.
    """
    return restate_known_dates(sales.where(F.col("Transaction_Date").isNotNull()))
