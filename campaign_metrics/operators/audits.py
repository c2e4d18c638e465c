"""Audits of the raw inputs and of what the reports' joins leave out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_metrics.functions.dates import mdy_is_valid, month_name, parse_mdy
from campaign_metrics.functions.rates import rate_is_valid
from campaign_metrics.operators.joins import bounded_broadcast


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: declared type, the table's row count and the column's null count.

    One pass over the table computes every count; the result is then unpivoted.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"_nulls_{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nulls_{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.col("_rows").alias("row_count"), F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type", "row_count", "null_count"
    )


def invalid_texts(df: DataFrame, table_name: str, column: str, kind: str) -> DataFrame:
    """Distinct texts of ``column`` that cleaning would reject, with their row counts.

    ``kind`` is ``date`` (month/day/four-digit year) or ``rate`` (a whole percentage).
    """
    valid = mdy_is_valid(F.col(column)) if kind == "date" else rate_is_valid(F.col(column))
    return (
        df.where(~valid)
        .groupBy(F.col(column).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "row_count")
    )


def dropped_lines(
    order_lines: DataFrame, coupons: DataFrame, gst_rates: DataFrame, shoppers: DataFrame, ad_spend: DataFrame
) -> DataFrame:
    """Number of raw order lines per reason an inner join of the reports would drop them.

    The three small tables are broadcast as distinct key sets; lines are then
    counted per customer before the customer table is consulted, so the
    shopper join sees one row per customer rather than every line.

    Only a null date is ``no_date``. A malformed one belongs to no month and no
    day, so its line counts as having neither a coupon offer nor a spend day.
    """
    lines = order_lines.select(
        "CustomerID",
        "Product_Category",
        F.col("Transaction_Date").isNotNull().alias("_dated"),
        parse_mdy(F.col("Transaction_Date")).alias("_date"),
    ).withColumn("_month", month_name(F.col("_date")))
    offer_keys = bounded_broadcast(
        coupons.select(F.col("Product_Category").alias("_oc"), F.col("Month").alias("_om"), F.lit(True).alias("_has_offer")).distinct(),
        witness=coupons,
    )
    rate_keys = bounded_broadcast(
        gst_rates.select(F.col("Product_Category").alias("_rc"), F.lit(True).alias("_has_rate")).distinct(),
        witness=gst_rates,
    )
    spend_days = bounded_broadcast(
        ad_spend.select(parse_mdy(F.col("Date")).alias("_sd"), F.lit(True).alias("_has_spend"))
        .where(F.col("_sd").isNotNull())
        .distinct(),
        witness=ad_spend,
    )
    flagged = (
        lines.join(offer_keys, (F.col("Product_Category") == F.col("_oc")) & (F.col("_month") == F.col("_om")), "left")
        .join(rate_keys, F.col("Product_Category") == F.col("_rc"), "left")
        .join(spend_days, F.col("_date") == F.col("_sd"), "left")
    )
    dated = F.col("_dated")
    per_customer = flagged.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(~dated).alias("no_date"),
        F.count_if(dated & F.col("_has_offer").isNull()).alias("no_coupon_offer"),
        F.count_if(F.col("_has_rate").isNull()).alias("no_gst_rate"),
        F.count_if(dated & F.col("_has_spend").isNull()).alias("no_spend_day"),
    )
    known = shoppers.where(F.col("CustomerID").isNotNull()).select(
        F.col("CustomerID").alias("_known"), F.lit(True).alias("_is_known")
    )
    totals = per_customer.join(known, F.col("CustomerID") == F.col("_known"), "left").agg(
        *[F.sum(c).alias(c) for c in ("no_date", "no_coupon_offer", "no_gst_rate", "no_spend_day")],
        F.sum(F.when(F.col("_is_known").isNull(), F.col("_lines"))).alias("unknown_customer"),
    )
    reasons = ["no_date", "no_coupon_offer", "no_gst_rate", "unknown_customer", "no_spend_day"]
    entries = F.array(
        *[F.struct(F.lit(r).alias("reason"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("line_count")) for r in reasons]
    )
    return totals.select(F.inline(entries))


def duplicate_keys(ad_spend: DataFrame, gst_rates: DataFrame, shoppers: DataFrame, coupons: DataFrame) -> DataFrame:
    """Dimension keys that occur in two or more rows, per table. Null keys are ignored."""
    keyed = [
        ("ad_spend_daily", ad_spend, F.date_format(parse_mdy(F.col("Date")), "yyyy-MM-dd")),
        ("gst_rates", gst_rates, F.col("Product_Category")),
        ("shoppers", shoppers, F.col("CustomerID").cast("string")),
        ("coupon_offers", coupons, F.concat(F.col("Month"), F.lit("|"), F.col("Product_Category"))),
    ]
    repeated = [
        df.select(key.alias("key_value"))
        .where(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") >= 2)
        .select(F.lit(name).alias("table_name"), "key_value", "row_count")
        for name, df, key in keyed
    ]
    return reduce(DataFrame.unionByName, repeated)
