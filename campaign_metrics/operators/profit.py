"""Coupon profit after delivery, tax and allocated ad spend.

All figures are over *taxed* lines: those with both a coupon offer and a tax
rate, priced and rounded to 1 place. Two kinds of results are built on them.

* Line lists: ``taxed_lines``, ``allocate_spend`` and ``line_costs`` keep one
  row per line.
* Profit reports read the lines once and shrink them in steps:
  ``order_parts`` moves the lines to their order's task, sums them there and
  divides the order's delivery charges by its number of lines, ``redeemed_days`` sums those parts per day, where
  they meet the day's ad spend, and ``sum_days`` adds up the days.

An order's line count and a day's revenue cover lines of every status, so both
are taken before the other lines are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_metrics.functions.money import as_percent_text, cent, exact_ratio, is_redeemed, zero
from campaign_metrics.operators.eligibility import attach_coupons
from campaign_metrics.operators.joins import bounded_broadcast
from campaign_metrics.operators.pricing import price_lines
from campaign_metrics.operators.spend import spend_by_day

SPREAD = 1024  # tasks that may share the lines without an order id
COUPON_KEYS = ["Coupon_Code", "Discount_pct"]
TOTALS = (
    "order_count",
    "coupon_used_count",
    "total_revenue_after_discount",
    "total_discount",
    "cogs_exact",
    "online_exact",
    "offline_exact",
)


def _spread(*values: str) -> Column:
    """Deals lines without an order id out by their other values; 0 for all others, which stay with their order."""
    return F.when(F.col("Transaction_ID").isNull(), F.pmod(F.xxhash64(*values), F.lit(SPREAD))).otherwise(0)


def with_order_line_counts(lines: DataFrame) -> DataFrame:
    """Add ``transaction_line_count``: lines sharing the order id, null ids counting as one order.

    Lines move once, to the task of their order. Those without an order id are dealt out, as they match no order, and
    take their count from a single total; only their rows are read for it.
    """
    spread = _spread("Transaction_Date_fmt", "Product_Category", "Quantity", "Avg_Price", "Delivery_Charges")
    count, order = F.count(F.lit(1)), F.col("Transaction_ID")
    without_id = lines.where(order.isNull()).agg(count).scalar()
    counted = count.over(Window.partitionBy("Transaction_ID", "_spread"))
    return (
        lines.withColumn("_spread", spread)
        .withColumn("transaction_line_count", counted)
        .withColumn("transaction_line_count", F.when(order.isNull(), without_id).otherwise(F.col("transaction_line_count")))
        .drop("_spread")
    )


def taxed_base(sales: DataFrame, coupons: DataFrame, tax: DataFrame) -> DataFrame:
    """Coupon-eligible lines with a tax row, revenue and discount rounded to 1 place.

    Day totals and spend allocation need nothing more; only costs need the
    order line count, which costs a shuffle by order id.
    """
    priced = price_lines(attach_coupons(sales, coupons), round_to=1)
    rates = bounded_broadcast(tax.select("Product_Category", "GST_fmt"))
    return priced.join(rates, ["Product_Category"], "inner")


def taxed_lines(sales: DataFrame, coupons: DataFrame, tax: DataFrame) -> DataFrame:
    """Taxed coupon-eligible lines with the number of such lines in their order."""
    return with_order_line_counts(taxed_base(sales, coupons, tax))


def daily_revenue(taxed: DataFrame) -> DataFrame:
    """Per line date: the sum of rounded line revenue over taxed lines of all statuses."""
    return taxed.groupBy(F.col("Transaction_Date_fmt").alias("_day")).agg(
        F.sum("revenue_after_discount").alias("_revenue")
    )


def daily_spend_base(spend: DataFrame, taxed: DataFrame) -> DataFrame:
    """Every spend row with its day's taxed-line revenue (0 when the day has none)."""
    revenue = daily_revenue(taxed)
    return spend.join(revenue, F.col("Date_fmt") == F.col("_day"), "left").select(
        "Date_fmt",
        "Online_Spend",
        "Offline_Spend",
        F.coalesce(F.col("_revenue"), zero()).cast("decimal(38,1)").alias("total_daily_revenue"),
    )


def spend_share(revenue: Column, spend: Column, day_revenue: Column) -> Column:
    """``revenue * spend / day_revenue`` with at least 16 fractional digits kept."""
    product = (revenue.cast("decimal(20,1)") * spend.cast("decimal(16,2)")).cast("decimal(24,3)")
    return product / day_revenue.cast("decimal(20,1)")


def allocate_spend(taxed: DataFrame, spend: DataFrame) -> DataFrame:
    """Pair each taxed line with every spend row of its day and give it its revenue share.

    A line whose day has no spend row keeps one row with zero allocations; a
    day whose revenue is not positive allocates nothing. The per-day table has
    one row per spend row, so it is broadcast once the spend table's size is
    checked.
    """
    days = bounded_broadcast(
        daily_spend_base(spend, taxed).select(
            F.col("Date_fmt").alias("_day"), "Online_Spend", "Offline_Spend", "total_daily_revenue"
        ),
        witness=spend,
    )
    day_revenue, r = F.col("total_daily_revenue"), F.col("revenue_after_discount")

    def allocated(channel: str) -> Column:
        return F.when(day_revenue > 0, spend_share(r, F.col(channel), day_revenue)).otherwise(zero())

    return taxed.join(days, F.col("Transaction_Date_fmt") == F.col("_day"), "left").withColumns(
        {
            "allocated_online_spend": allocated("Online_Spend"),
            "allocated_offline_spend": allocated("Offline_Spend"),
        }
    )


def line_tax(revenue: Column, gst: Column) -> Column:
    """Tax on a line's revenue; a null rate counts as 0."""
    return (revenue.cast("decimal(20,1)") * F.coalesce(gst, F.lit(0)) * cent()).cast("decimal(28,3)")


def line_costs(taxed: DataFrame) -> DataFrame:
    """Add ``per_row_cogs`` to taxed lines: their share of the order's delivery charge plus tax.

    A null charge counts as 0; null revenue gives a null cost.
    """
    share = F.coalesce(F.col("Delivery_Charges"), zero()) / F.col("transaction_line_count")
    tax = line_tax(F.col("revenue_after_discount"), F.col("GST_fmt"))
    return taxed.withColumn("per_row_cogs", share.cast("decimal(28,12)") + tax)


def day_spend_totals(spend: DataFrame, taxed: DataFrame) -> DataFrame:
    """Per distinct spend day: spend rows, each channel's total, and the day's taxed-line revenue."""
    revenue = daily_revenue(taxed)
    return (
        spend_by_day(spend)
        .where(F.col("Date_fmt").isNotNull())
        .join(revenue, F.col("Date_fmt") == F.col("_day"), "left")
        .select(
            F.col("Date_fmt").alias("_day"),
            "spend_rows",
            "online_total",
            "offline_total",
            F.coalesce(F.col("_revenue"), zero()).alias("day_revenue"),
        )
    )


def _by_day(keys: list) -> list:
    return list(dict.fromkeys([*keys, "Transaction_Date_fmt"]))


def line_parts(taxed: DataFrame, keys: list) -> DataFrame:
    """Each taxed line as a part for :func:`redeemed_days`, with its ``per_row_cogs`` if it has any."""
    costs = F.col("per_row_cogs") if "per_row_cogs" in taxed.columns else zero()
    return taxed.select(
        *_by_day(keys),
        is_redeemed(F.col("Coupon_Status")).alias("redeemed"),
        F.lit(1).alias("lines"),
        F.col("revenue_after_discount").alias("revenue"),
        F.col("discount_amount").alias("discount"),
        costs.alias("costs"),
    )


def order_sums(taxed: DataFrame, keys: list) -> DataFrame:
    """Taxed lines summed per order, group in ``keys``, day and redemption.

    Lines move once, to the task of their order, and everything that concerns an order is worked out there. Lines
    without an order id are dealt out over many tasks.
    """
    revenue = F.col("revenue_after_discount")
    lines = taxed.select(
        *_by_day(keys),
        "Transaction_ID",
        _spread("Transaction_Date_fmt", *keys, "revenue_after_discount", "Delivery_Charges").alias("spread"),
        is_redeemed(F.col("Coupon_Status")).alias("redeemed"),
        revenue.alias("revenue"),
        F.col("discount_amount").alias("discount"),
        F.when(revenue.isNotNull(), F.coalesce(F.col("Delivery_Charges"), zero())).alias("charges"),
        line_tax(revenue, F.col("GST_fmt")).alias("tax"),
    ).repartition("Transaction_ID", "spread")
    return lines.groupBy("Transaction_ID", "spread", *_by_day(keys), "redeemed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").alias("revenue"),
        F.sum("discount").alias("discount"),
        F.sum("charges").cast("decimal(20,2)").alias("charges"),
        F.sum("tax").cast("decimal(38,3)").alias("tax"),
    )


def _delivery_share(charges: Column, lines: Column) -> Column:
    return (charges.cast("decimal(20,2)") / lines.cast("decimal(14,0)")).cast("decimal(28,12)")


def delivery_costs() -> Column:
    """Charges in :func:`order_sums` over their order's number of lines; null without an order id."""
    order_lines = F.sum("lines").over(Window.partitionBy("Transaction_ID", "spread"))
    return F.when(F.col("Transaction_ID").isNotNull(), _delivery_share(F.col("charges"), order_lines))


def as_parts(sums: DataFrame, delivery: Column) -> DataFrame:
    """:func:`order_sums` with their ``delivery`` costs as parts for :func:`redeemed_days`.

    All lines without an order id form one order, whose size is only known at the end. Their charges stay apart, in
    ``open_charges``, with the number of lines in ``open_lines``.
    """
    no_id = F.col("Transaction_ID").isNull()
    return sums.withColumns(
        {
            "costs": (F.coalesce(delivery, F.when(F.col("charges").isNotNull(), zero())) + F.col("tax")).cast("decimal(28,12)"),
            "open_charges": F.when(no_id, F.col("charges")),
            "open_lines": F.when(no_id, F.col("lines")),
        }
    ).drop("charges", "tax")


def order_parts(taxed: DataFrame, keys: list, with_orders: bool = False) -> DataFrame:
    """Taxed lines summed per order, group in ``keys``, day and redemption, with their exact ``costs``.

    With ``with_orders``, ``orders`` is 1 in one redeemed part per order and
    group and 0 elsewhere, so that its sum counts distinct orders.
    """
    sums = order_sums(taxed, keys)
    parts = as_parts(sums, delivery_costs())
    if with_orders:
        group = Window.partitionBy("Transaction_ID", "spread", *keys).orderBy(F.desc("redeemed"), "Transaction_Date_fmt")
        first = (F.row_number().over(group) == 1) & F.col("redeemed") & F.col("Transaction_ID").isNotNull()
        parts = parts.withColumn("orders", first.cast("int"))
    return parts.drop("Transaction_ID", "spread")


def redeemed_days(parts: DataFrame, spend: DataFrame, keys: list) -> DataFrame:
    """Exact totals of redeemed lines per group in ``keys`` and day, before any rounding.

    ``parts`` cover the day's taxed lines of every status. A group's share of
    a day's spend is its revenue times the day's spend over the day's revenue.
    Each line counts once per spend row of its day (once when there is none).
    """
    orders = [F.sum("orders").alias("order_count")] if "orders" in parts.columns else []
    sums = [c for c in ("lines", "revenue", "discount", "costs", "open_charges", "open_lines") if c in parts.columns]
    per_day = parts.groupBy(*_by_day(keys), "redeemed").agg(*orders, *[F.sum(c).alias(c) for c in sums])
    if "open_lines" in sums:
        # There are as many rows here as groups and days, however many lines there are, so one task can add them up.
        without_id = F.sum("open_lines").over(Window.partitionBy(F.lit(0)))
        share = F.coalesce(_delivery_share(F.col("open_charges"), without_id), zero())
        per_day = per_day.withColumn("costs", F.col("costs") + share)
    day_revenue = F.sum("revenue").over(Window.partitionBy("Transaction_Date_fmt"))
    joined = (
        per_day.withColumn("day_revenue", day_revenue)
        .where("redeemed")
        .join(spend_by_day(spend), F.col("Transaction_Date_fmt") == F.col("Date_fmt"), "left")
    )
    rows = F.coalesce(F.col("spend_rows"), F.lit(1))
    copies, revenue = rows.cast("decimal(9,0)"), F.col("revenue")
    shared = F.col("spend_rows").isNotNull() & (F.col("day_revenue") > 0)

    def allocated(total: str) -> Column:
        share = F.when(shared, spend_share(revenue, F.col(total), F.col("day_revenue"))).otherwise(zero())
        return share.cast("decimal(38,16)")

    return joined.select(
        *_by_day(keys),
        *(["order_count"] if orders else []),
        (F.col("lines") * rows).alias("coupon_used_count"),
        (revenue.cast("decimal(28,1)") * copies).cast("decimal(38,1)").alias("total_revenue_after_discount"),
        (F.col("discount").cast("decimal(28,1)") * copies).cast("decimal(38,1)").alias("total_discount"),
        (F.col("costs").cast("decimal(28,12)") * copies).cast("decimal(38,12)").alias("cogs_exact"),
        allocated("online_total").alias("online_exact"),
        allocated("offline_total").alias("offline_exact"),
    )


def sum_days(days: DataFrame, keys: list) -> DataFrame:
    """The totals of :func:`redeemed_days` added up per group in ``keys``, types unchanged."""
    totals = [f for f in days.schema if f.name not in _by_day(keys) and f.name in TOTALS]
    return days.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in totals])


def round_totals(totals: DataFrame, keys: list) -> DataFrame:
    """Round exact cost and allocated-spend totals half away from zero to 1 place."""
    counts = [c for c in ("order_count", "coupon_used_count") if c in totals.columns]
    return totals.select(
        *keys,
        *counts,
        "total_revenue_after_discount",
        "total_discount",
        F.round("cogs_exact", 1).cast("decimal(38,1)").alias("total_cogs"),
        F.round("online_exact", 1).cast("decimal(38,1)").alias("total_online_ad_spend"),
        F.round("offline_exact", 1).cast("decimal(38,1)").alias("total_offline_ad_spend"),
    )


def profit_rollup(sales: DataFrame, coupons: DataFrame, tax: DataFrame, spend: DataFrame, keys: list) -> DataFrame:
    """Totals over redeemed taxed lines per group in ``keys``.

    Revenue and discount are exact sums of the rounded line values; cost and
    each channel's allocated spend are exact sums rounded to 1 place.
    """
    parts = order_parts(taxed_base(sales, coupons, tax), keys, with_orders=True)
    return round_totals(sum_days(redeemed_days(parts, spend, keys), keys), keys)


def profit_days(sales: DataFrame, coupons: DataFrame, tax: DataFrame, spend: DataFrame) -> DataFrame:
    """Exact totals per coupon code, discount level and day: a small table that every profit report can be read from."""
    return redeemed_days(order_parts(taxed_base(sales, coupons, tax), COUPON_KEYS), spend, COUPON_KEYS)


def profit_metrics(rollup: DataFrame) -> DataFrame:
    """Add ``net_profit`` (2 places) and ``profit_margin`` (percent, 2 places, null at zero revenue)."""
    revenue = F.col("total_revenue_after_discount")
    profit = revenue - F.col("total_cogs") - (F.col("total_online_ad_spend") + F.col("total_offline_ad_spend"))
    margin = F.when(revenue != 0, exact_ratio(profit * F.lit(100), revenue, 2, num_scale=1, den_scale=1))
    return rollup.withColumns(
        {
            "net_profit": F.round(profit, 2).cast("decimal(38,2)"),
            "profit_margin": margin.cast("decimal(38,2)"),
        }
    )


def _metrics(days: DataFrame, keys: list) -> DataFrame:
    return profit_metrics(round_totals(sum_days(days, keys), keys))


def coupon_profit_numeric(days: DataFrame) -> DataFrame:
    """Profit per (code, discount) from :func:`profit_days`, as numbers, lowest margin first, nulls last."""
    metrics = _metrics(days, COUPON_KEYS)
    return metrics.orderBy(F.asc_nulls_last("profit_margin")).select(
        "Coupon_Code",
        F.col("Discount_pct").alias("discount_pct"),
        "coupon_used_count",
        "total_revenue_after_discount",
        "net_profit",
        "profit_margin",
    )


def discount_profit_numeric(days: DataFrame) -> DataFrame:
    """Profit per discount level from :func:`profit_days`, as numbers, lowest margin first, nulls last."""
    metrics = _metrics(days, ["Discount_pct"])
    return metrics.orderBy(F.asc_nulls_last("profit_margin")).select(
        F.col("Discount_pct").alias("discount_pct"),
        "coupon_used_count",
        "total_revenue_after_discount",
        "net_profit",
        "profit_margin",
    )


def _as_text_report(metrics: DataFrame, with_code: bool) -> DataFrame:
    margin_text = as_percent_text(F.col("profit_margin")).alias("profit_margin_pct")
    columns = [
        as_percent_text(F.col("Discount_pct")).alias("discount_pct"),
        "coupon_used_count",
        "total_revenue_after_discount",
        "net_profit",
        margin_text,
    ]
    if with_code:
        columns.insert(0, "Coupon_Code")
    # Margins sort as text in binary order, so "30.58%" comes before "9.26%".
    return metrics.select(*columns).orderBy("profit_margin_pct")


def coupon_profit(days: DataFrame) -> DataFrame:
    """Profit per (code, discount) from :func:`profit_days`, percent columns as text, sorted by margin text."""
    return _as_text_report(_metrics(days, COUPON_KEYS), with_code=True)


def discount_profit(days: DataFrame) -> DataFrame:
    """Profit per discount level from :func:`profit_days`, percent columns as text, sorted by margin text."""
    return _as_text_report(_metrics(days, ["Discount_pct"]), with_code=False)


def allocation_conservation_check(sales: DataFrame, coupons: DataFrame, tax: DataFrame, spend: DataFrame) -> DataFrame:
    """Per spend day: its spend, its taxed-line revenue, the spend allocated to its lines, and whether they balance."""
    taxed = taxed_base(sales, coupons, tax)
    allocated = (
        allocate_spend(taxed, spend)
        .where(F.col("_day").isNotNull())
        .groupBy(F.col("Transaction_Date_fmt").alias("_alloc_day"))
        .agg(
            F.sum(F.coalesce(F.col("allocated_online_spend"), zero())).alias("_on"),
            F.sum(F.coalesce(F.col("allocated_offline_spend"), zero())).alias("_off"),
        )
    )
    days = day_spend_totals(spend, taxed)
    online = F.coalesce(F.col("online_total"), zero()).cast("decimal(38,2)")
    offline = F.coalesce(F.col("offline_total"), F.lit(0)).cast("bigint")
    alloc_on = F.coalesce(F.col("_on"), zero()).cast("double")
    alloc_off = F.coalesce(F.col("_off"), zero()).cast("double")
    tolerance = F.lit(1e-6)
    balanced = (F.col("day_revenue") <= 0) | (
        (F.abs(alloc_on - online.cast("double")) <= tolerance) & (F.abs(alloc_off - offline.cast("double")) <= tolerance)
    )
    return days.join(allocated, F.col("_day") == F.col("_alloc_day"), "left").select(
        F.col("_day").alias("Date_fmt"),
        online.alias("online_spend"),
        offline.alias("offline_spend"),
        F.col("day_revenue").cast("decimal(38,1)").alias("total_daily_revenue"),
        alloc_on.alias("allocated_online"),
        alloc_off.alias("allocated_offline"),
        F.coalesce(balanced, F.lit(False)).alias("balanced"),
    )


def unallocated_spend(sales: DataFrame, coupons: DataFrame, tax: DataFrame, spend: DataFrame) -> DataFrame:
    """Per spend year: spend on days with no positive taxed revenue, and spend allocated to unredeemed lines.

    Neither reaches a profit report. Unredeemed lines are first summed per
    day, and each day's allocation is that revenue times the day's spend over
    the day's revenue.
    """
    taxed = taxed_base(sales, coupons, tax)
    base = daily_spend_base(spend, taxed).where(F.col("Date_fmt").isNotNull())
    idle = F.col("total_daily_revenue") <= 0
    idle_by_year = base.groupBy(F.year("Date_fmt").alias("Year")).agg(
        F.sum(F.when(idle, F.col("Online_Spend"))).alias("_idle_on"),
        F.sum(F.when(idle, F.col("Offline_Spend"))).alias("_idle_off"),
    )
    unredeemed = (
        taxed.where(~is_redeemed(F.col("Coupon_Status")))
        .groupBy(F.col("Transaction_Date_fmt").alias("_line_day"))
        .agg(F.sum("revenue_after_discount").alias("_unredeemed_revenue"))
    )
    days = day_spend_totals(spend, taxed)
    day_revenue = F.col("day_revenue")

    def allocated(total: str) -> Column:
        return F.when(day_revenue > 0, spend_share(F.col("_unredeemed_revenue"), F.col(total), day_revenue))

    unredeemed_by_year = (
        days.join(unredeemed, F.col("_day") == F.col("_line_day"), "inner")
        .groupBy(F.year("_day").alias("Year"))
        .agg(F.sum(allocated("online_total")).alias("_un_on"), F.sum(allocated("offline_total")).alias("_un_off"))
    )
    return idle_by_year.join(unredeemed_by_year, ["Year"], "left").select(
        "Year",
        F.coalesce(F.col("_idle_on"), zero()).cast("decimal(38,2)").alias("idle_online"),
        F.coalesce(F.col("_idle_off"), F.lit(0)).cast("bigint").alias("idle_offline"),
        F.coalesce(F.col("_un_on"), zero()).cast("double").alias("unredeemed_online"),
        F.coalesce(F.col("_un_off"), zero()).cast("double").alias("unredeemed_offline"),
    )


def delivery_share_check(sales: DataFrame, coupons: DataFrame, tax: DataFrame) -> DataFrame:
    """Per order among taxed lines: line count, charge range, and the sum of the lines' delivery shares."""
    taxed = taxed_base(sales, coupons, tax).where(F.col("Transaction_ID").isNotNull())
    charges = F.sum(F.coalesce(F.col("Delivery_Charges"), zero())).cast("decimal(20,2)")
    checked = taxed.groupBy("Transaction_ID").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("Delivery_Charges").alias("charge_min"),
        F.max("Delivery_Charges").alias("charge_max"),
        (charges / F.count(F.lit(1))).cast("double").alias("share_sum"),
    )
    return checked.withColumn("consistent", F.col("charge_min").eqNullSafe(F.col("charge_max")))
