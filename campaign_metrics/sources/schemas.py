"""Declared schemas of the five raw inputs.

Inputs are always read with these schemas, never inferred, so that a file with
a drifted type fails at read time instead of silently changing arithmetic.
Dates and tax rates are still text here; the cleaning operators parse them.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(12, 2)

ORDER_LINES = StructType(
    [
        StructField("CustomerID", LongType()),
        StructField("Transaction_ID", LongType()),
        StructField("Transaction_Date", StringType()),
        StructField("Product_Category", StringType()),
        StructField("Quantity", IntegerType()),
        StructField("Avg_Price", MONEY),
        StructField("Delivery_Charges", MONEY),
        StructField("Coupon_Status", StringType()),
    ]
)

SHOPPERS = StructType(
    [
        StructField("CustomerID", LongType()),
        StructField("Gender", StringType()),
        StructField("Location", StringType()),
        StructField("Tenure_Months", IntegerType()),
    ]
)

COUPON_OFFERS = StructType(
    [
        StructField("Month", StringType()),
        StructField("Product_Category", StringType()),
        StructField("Coupon_Code", StringType()),
        StructField("Discount_pct", IntegerType()),
    ]
)

AD_SPEND_DAILY = StructType(
    [
        StructField("Date", StringType()),
        StructField("Offline_Spend", IntegerType()),
        StructField("Online_Spend", MONEY),
    ]
)

GST_RATES = StructType(
    [
        StructField("Product_Category", StringType()),
        StructField("GST", StringType()),
    ]
)

INPUT_SCHEMAS = {
    "order_lines": ORDER_LINES,
    "shoppers": SHOPPERS,
    "coupon_offers": COUPON_OFFERS,
    "ad_spend_daily": AD_SPEND_DAILY,
    "gst_rates": GST_RATES,
}

# Upper bounds on the dimension tables that are broadcast to every task. The
# coupon, tax and spend tables do not grow with sales; a table found above its
# bound is joined by shuffle instead.
BROADCAST_ROW_LIMIT = 200_000
