"""How much revenue rises with advertising, estimated by least squares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_metrics.functions.money import zero
from campaign_metrics.operators.eligibility import attach_coupons
from campaign_metrics.operators.pricing import price_lines
from campaign_metrics.operators.spend import spend_by_day

# Shares of a channel's variation below which rounding could have made it up.
CONSTANT, COLLINEAR = 1e-18, 1e-10


def daily_observations(sales: DataFrame, coupons: DataFrame, spend: DataFrame) -> DataFrame:
    """Revenue of coupon-eligible lines and each channel's spend, for days that have both; nulls add nothing."""
    revenue = F.coalesce("revenue_after_discount", zero())
    per_day = price_lines(attach_coupons(sales, coupons)).groupBy("Transaction_Date_fmt").agg(F.sum(revenue).alias("revenue"))
    amount = lambda column: F.coalesce(column, F.lit(0)).cast("double")
    return per_day.join(spend_by_day(spend), F.col("Transaction_Date_fmt") == F.col("Date_fmt")).select(
        F.col("Date_fmt").alias("day"),
        amount("revenue").alias("revenue"),
        amount("online_total").alias("online"),
        amount("offline_total").alias("offline"),
    )


def spend_effects(days: DataFrame) -> DataFrame:
    """The rise in ``revenue`` per unit of ``online`` and of ``offline`` spend, with standard errors.

    These are the least-squares coefficients of both channels together, with an intercept for every calendar month.
    Taking each month's means off all values first leaves sums of products, from which both follow. An effect is null
    where its channel never varies within a month or the channels vary only together.
    """
    month = Window.partitionBy(F.trunc("day", "month"))
    off_mean = {c: F.col(c) - F.avg(c).over(month) for c in ("revenue", "online", "offline")}
    first = (F.row_number().over(month.orderBy("day")) == 1).cast("long")
    size = {f"{c}_size": F.col(c) ** 2 for c in ("online", "offline")}
    varied = days.withColumns({**size, "first": first}).withColumns(off_mean)
    product = lambda a, b: F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0))
    sums = varied.agg(
        F.count(F.lit(1)).alias("day_count"),
        F.coalesce(F.sum("first"), F.lit(0)).alias("months"),
        product("revenue", "revenue").alias("rr"),
        *[product(c, "revenue").alias(f"{c}_r") for c in ("online", "offline")],
        *[product(c, c).alias(c) for c in ("online", "offline")],
        *[F.sum(f"{c}_size").alias(f"{c}_size") for c in ("online", "offline")],
        product("online", "offline").alias("both"),
    )
    varies = {c: F.coalesce(F.col(c) > CONSTANT * F.col(f"{c}_size"), F.lit(False)) for c in ("online", "offline")}
    alone = ~(varies["online"] & varies["offline"])
    determinant = F.col("online") * F.col("offline") - F.col("both") ** 2
    apart = determinant > COLLINEAR * F.col("online") * F.col("offline")

    def effect(own: str, other: str) -> Column:
        joint = (F.col(f"{own}_r") * F.col(other) - F.col(f"{other}_r") * F.col("both")) / determinant
        return F.when(varies[own] & alone, F.col(f"{own}_r") / F.col(own)).when(varies[own] & apart, joint)

    sums = sums.withColumns({"online_effect": effect("online", "offline"), "offline_effect": effect("offline", "online")})
    explained = sum(F.coalesce(F.col(f"{c}_effect") * F.col(f"{c}_r"), F.lit(0.0)) for c in ("online", "offline"))
    freedom = F.col("day_count") - F.col("months") - 2
    variance = F.when(freedom > 0, F.greatest(F.col("rr") - explained, F.lit(0.0)) / freedom)

    def row(own: str, other: str) -> Column:
        spread = F.when(alone, 1 / F.col(own)).otherwise(F.col(other) / determinant)
        error = F.when(F.col(f"{own}_effect").isNotNull(), F.sqrt(variance * spread))
        return F.struct(F.lit(own).alias("channel"), F.col(f"{own}_effect").alias("effect"), error.alias("std_error"), "day_count")

    return sums.select(F.inline(F.array(row("online", "offline"), row("offline", "online"))))
