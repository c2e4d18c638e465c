"""Ad spend roll-ups. The spend table has one row per day and does not grow with sales."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_metrics.functions.dates import month_name

LOCATIONS = 5  # spend is split evenly over the shop's five locations


def monthly_spend(spend: DataFrame) -> DataFrame:
    """Each channel's spend per month of the year, all years merged.

    Re-sent days count each time they appear; rows with a null date are left out.
    """
    return (
        spend.where(F.col("Date_fmt").isNotNull())
        .groupBy(month_name(F.col("Date_fmt")).alias("Month"), F.month("Date_fmt").alias("Month_Num"))
        .agg(
            F.sum("Offline_Spend").cast("bigint").alias("Offline_Spend"),
            F.sum("Online_Spend").cast("decimal(38,2)").alias("Online_Spend"),
        )
    )


def period_spend(spend: DataFrame) -> DataFrame:
    """Each channel's spend per calendar (year, month)."""
    return (
        spend.where(F.col("Date_fmt").isNotNull())
        .groupBy(
            F.year("Date_fmt").alias("Year"),
            month_name(F.col("Date_fmt")).alias("Month"),
            F.month("Date_fmt").alias("Month_Num"),
        )
        .agg(
            F.sum("Offline_Spend").cast("bigint").alias("Offline_Spend"),
            F.sum("Online_Spend").cast("decimal(38,2)").alias("Online_Spend"),
        )
    )


def annual_spend_share(spend: DataFrame, locations: int = LOCATIONS) -> DataFrame:
    """Each year's offline plus online spend divided evenly over ``locations``.

    A day with either channel null adds nothing; the share is rounded half away
    from zero to cents and is null when no day of the year has both values.
    """
    both = F.col("Offline_Spend") + F.col("Online_Spend")
    return (
        spend.where(F.col("Date_fmt").isNotNull())
        .groupBy(F.year("Date_fmt").alias("Year"))
        .agg(F.sum(both).alias("_total"))
        .select(
            "Year",
            F.round(F.col("_total").cast("decimal(24,2)") / F.lit(Decimal(locations)), 2)
            .cast("decimal(38,2)")
            .alias("ad_spend"),
        )
    )


def spend_by_day(spend: DataFrame) -> DataFrame:
    """Per distinct spend day: its number of rows and each channel's total.

    ``spend_rows`` counts re-sent copies; the totals skip nulls and are null
    when every row of the day is null for that channel.
    """
    return spend.groupBy("Date_fmt").agg(
        F.count(F.lit(1)).alias("spend_rows"),
        F.sum("Online_Spend").alias("online_total"),
        F.sum("Offline_Spend").alias("offline_total"),
    )
