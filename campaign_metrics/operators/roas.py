"""Return on ad spend and cost per order.

Revenue and spend are aggregated separately and joined only as small
aggregates, so ad spend never meets individual order lines here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_metrics.functions.money import exact_ratio, nonzero_divisor
from campaign_metrics.functions.segments import tenure_segment
from campaign_metrics.functions.sketches import approx_distinct
from campaign_metrics.operators.cleaning import dated_sales
from campaign_metrics.operators.eligibility import attach_coupons
from campaign_metrics.operators.orders import monthly_orders, period_orders
from campaign_metrics.operators.pricing import price_lines, price_lines_over_category_offers
from campaign_metrics.operators.spend import annual_spend_share, monthly_spend, period_spend


def revenue_by_month(sales: DataFrame, coupons: DataFrame) -> DataFrame:
    """Exact discounted revenue of coupon-eligible lines per month of the year."""
    priced = price_lines(attach_coupons(sales, coupons))
    return priced.groupBy("Month", "Month_Num").agg(
        F.sum("revenue_after_discount").cast("decimal(38,4)").alias("revenue_after_coupon")
    )


def monthly_roas(sales: DataFrame, coupons: DataFrame, spend: DataFrame) -> DataFrame:
    """Revenue of the month over each channel's spend of the month, months of all years merged.

    Rounded half away from zero to 2 places, in month order. A zero spend
    total fails the job.
    """
    revenue = revenue_by_month(sales, coupons)
    channels = monthly_spend(spend)
    rev = F.col("revenue_after_coupon")
    return (
        revenue.join(channels, ["Month", "Month_Num"], "inner")
        .orderBy("Month_Num")
        .select(
            "Month",
            exact_ratio(rev, nonzero_divisor(F.col("Offline_Spend"), "offline spend"), 2)
            .cast("decimal(38,2)")
            .alias("roas_offline"),
            exact_ratio(rev, nonzero_divisor(F.col("Online_Spend"), "online spend"), 2)
            .cast("decimal(38,2)")
            .alias("roas_online"),
        )
    )


def _customer_year_revenue(priced: DataFrame) -> DataFrame:
    """Revenue and line count per (customer, year), before meeting the customer table.

    Pre-aggregating collapses the lines of a heavy buyer map-side, so the join
    with customers shuffles one row per customer and year instead of lines.
    """
    return priced.groupBy("CustomerID", F.year("Transaction_Date_fmt").alias("Year")).agg(
        F.sum("revenue_after_discount").alias("revenue"), F.count(F.lit(1)).alias("line_count")
    )


def _priced_for_reach(sales: DataFrame, coupons: DataFrame, match_month: bool) -> DataFrame:
    if match_month:
        return price_lines(attach_coupons(sales, coupons))
    return price_lines_over_category_offers(sales, coupons)


def revenue_by_year_location(
    sales: DataFrame, coupons: DataFrame, customers: DataFrame, match_month: bool = True
) -> DataFrame:
    """Exact discounted revenue and eligible line count per (year, customer location).

    Unknown or null customers drop. With ``match_month=False`` each line is
    counted once per offer of its category, whatever the month.
    """
    per_customer = _customer_year_revenue(_priced_for_reach(sales, coupons, match_month))
    return (
        per_customer.join(customers.select("CustomerID", "Location"), ["CustomerID"], "inner")
        .groupBy("Year", "Location")
        .agg(
            F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
            F.sum("line_count").cast("bigint").alias("line_count"),
        )
    )


def location_roas(
    sales: DataFrame, coupons: DataFrame, customers: DataFrame, spend: DataFrame, match_month: bool = False
) -> DataFrame:
    """Yearly revenue per location over an even share of the year's spend.

    Revenue is rounded to cents per (year, location), the share to cents per
    year, and the ratio to 6 places, all half away from zero. By default each
    line is paired with every offer of its category, whatever the month, and
    so counts once per offer; ``match_month=True`` prices each line by its own
    month's offer. Unordered. A zero share fails the job.
    """
    # Dateless lines have no year and so meet no year's share.
    revenue = revenue_by_year_location(dated_sales(sales), coupons, customers, match_month)
    share = annual_spend_share(spend)
    return revenue.join(share, ["Year"], "inner").select(
        "Year",
        "Location",
        exact_ratio(
            F.round("revenue", 2), nonzero_divisor(F.col("ad_spend"), "spend share"), 6, num_scale=2
        )
        .cast("decimal(38,6)")
        .alias("roas"),
    )


def segment_revenue(
    sales: DataFrame,
    coupons: DataFrame,
    customers: DataFrame,
    match_month: bool = False,
    approximate: bool = False,
) -> DataFrame:
    """Distinct buyers and discounted revenue per tenure segment, gender and year.

    Highest revenue first, nulls first. By default each line counts once per
    offer of its category, whatever the month; ``match_month=True`` prices it
    by its own month's offer. With ``approximate`` the buyer count is a
    HyperLogLog sketch estimate; revenue stays exact.
    """
    per_customer = _customer_year_revenue(_priced_for_reach(sales, coupons, match_month))
    people = customers.select(
        "CustomerID", "Gender", tenure_segment(F.col("Tenure_Months")).alias("tenure_segment")
    )
    # Customer ids are unique in the shopper table and the pre-aggregate has one
    # row per customer and year, so each row of a group is a distinct buyer.
    buyers = approx_distinct("CustomerID") if approximate else F.count(F.lit(1)).cast("bigint")
    return (
        per_customer.join(people, ["CustomerID"], "inner")
        .groupBy("tenure_segment", "Gender", "Year")
        .agg(
            buyers.alias("customer_count"),
            F.round(F.sum("revenue"), 2).cast("decimal(38,2)").alias("revenue_after_disc"),
        )
        .orderBy(F.desc_nulls_first("revenue_after_disc"))
    )


def location_buyers(sales: DataFrame, coupons: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per (year, location), offers matched by month.

    Lines are first reduced to one row per (customer, year) map-side, then
    meet the customer table; each group's buyers are counted with a sketch.
    """
    per_customer = _customer_year_revenue(price_lines(attach_coupons(sales, coupons)))
    return (
        per_customer.join(customers.select("CustomerID", "Location"), ["CustomerID"], "inner")
        .groupBy("Year", "Location")
        .agg(approx_distinct("CustomerID").alias("customer_count"))
    )


def cost_per_order(sales: DataFrame, spend: DataFrame, exact: bool = False) -> DataFrame:
    """Each channel's monthly spend over the month's distinct orders, in month order.

    By default offline spend per order drops its fraction (integer division)
    and online is rounded to cents; with ``exact`` both are rounded to cents.
    A month with lines but no order id fails the job.
    """
    orders = monthly_orders(sales)
    channels = monthly_spend(spend)
    count = nonzero_divisor(F.col("order_count"), "order count")
    if exact:
        offline = exact_ratio(F.col("Offline_Spend"), count, 2, num_scale=2, den_scale=0).cast("decimal(38,2)")
    else:
        offline = (F.col("Offline_Spend") / count).cast("bigint")
    online = exact_ratio(F.col("Online_Spend"), count, 2, num_scale=2, den_scale=0).cast("decimal(38,2)")
    return (
        orders.join(channels, ["Month", "Month_Num"], "inner")
        .orderBy("Month_Num")
        .select("Month", offline.alias("Offline_CPO"), online.alias("Online_CPO"))
    )


def monthly_efficiency(sales: DataFrame, coupons: DataFrame, spend: DataFrame) -> DataFrame:
    """ROAS and cost per order for each channel per calendar (year, month), years kept apart."""
    priced = price_lines(attach_coupons(sales, coupons))
    revenue = priced.groupBy(F.year("Transaction_Date_fmt").alias("Year"), "Month", "Month_Num").agg(
        F.sum("revenue_after_discount").alias("revenue")
    )
    orders = period_orders(sales)
    channels = period_spend(spend)
    keys = ["Year", "Month", "Month_Num"]
    rev = F.col("revenue")
    offline = nonzero_divisor(F.col("Offline_Spend"), "offline spend")
    online = nonzero_divisor(F.col("Online_Spend"), "online spend")
    count = nonzero_divisor(F.col("order_count"), "order count")
    return (
        revenue.join(orders, keys, "inner")
        .join(channels, keys, "inner")
        .orderBy("Year", "Month_Num")
        .select(
            "Year",
            "Month",
            exact_ratio(rev, offline, 2).cast("decimal(38,2)").alias("roas_offline"),
            exact_ratio(rev, online, 2).cast("decimal(38,2)").alias("roas_online"),
            exact_ratio(F.col("Offline_Spend"), count, 2, num_scale=2, den_scale=0)
            .cast("decimal(38,2)")
            .alias("Offline_CPO"),
            exact_ratio(F.col("Online_Spend"), count, 2, num_scale=2, den_scale=0)
            .cast("decimal(38,2)")
            .alias("Online_CPO"),
        )
    )


def location_extremes(roas: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` best and ``k`` worst locations per year by ``roas``.

    Ties are broken by location in ascending binary order, a null location
    last. The input has one row per (year, location), so each window holds a
    handful of rows.
    """
    by_name = F.asc_nulls_last("Location")
    top = Window.partitionBy("Year").orderBy(F.desc_nulls_last("roas"), by_name)
    bottom = Window.partitionBy("Year").orderBy(F.asc_nulls_last("roas"), by_name)
    ranked = roas.select(
        "Year",
        "Location",
        "roas",
        F.row_number().over(top).alias("_top"),
        F.row_number().over(bottom).alias("_bottom"),
    )
    sides = [
        ranked.where(F.col(rank) <= k).select(
            "Year", F.lit(side).alias("side"), F.col(rank).cast("int").alias("rank"), "Location", "roas"
        )
        for side, rank in (("top", "_top"), ("bottom", "_bottom"))
    ]
    return sides[0].unionByName(sides[1])
