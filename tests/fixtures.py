"""A tiny hand-built data set with known answers, written as single Parquet files.

All rows are made up for the tests. Each sales line exercises one rule; the
comment beside it says which.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

D = Decimal
MONEY = pa.decimal128(12, 2)

SCHEMAS = {
    "order_lines": pa.schema(
        [
            ("CustomerID", pa.int64()),
            ("Transaction_ID", pa.int64()),
            ("Transaction_Date", pa.string()),
            ("Product_Category", pa.string()),
            ("Quantity", pa.int32()),
            ("Avg_Price", MONEY),
            ("Delivery_Charges", MONEY),
            ("Coupon_Status", pa.string()),
        ]
    ),
    "shoppers": pa.schema(
        [("CustomerID", pa.int64()), ("Gender", pa.string()), ("Location", pa.string()), ("Tenure_Months", pa.int32())]
    ),
    "coupon_offers": pa.schema(
        [("Month", pa.string()), ("Product_Category", pa.string()), ("Coupon_Code", pa.string()), ("Discount_pct", pa.int32())]
    ),
    "ad_spend_daily": pa.schema([("Date", pa.string()), ("Offline_Spend", pa.int32()), ("Online_Spend", MONEY)]),
    "gst_rates": pa.schema([("Product_Category", pa.string()), ("GST", pa.string())]),
}

SHOPPERS = [(1, "F", "North", 6), (2, "M", "North", 7), (3, "F", "South", 23), (4, "M", "West", 24), (5, "F", "West", 50)]

COUPONS = [
    ("Jan", "Shirts", "TEE10", 10),
    ("Feb", "Shirts", "TEE20", 20),
    ("Jan", "Mugs", "MUG10", 10),
    ("Feb", "Mugs", "MUG20", 20),
    ("Jan", "Pads", "PAD10", 10),
    ("Feb", "Pads", "PAD20", 20),
]

GST = [("Shirts", "18%"), ("Mugs", "10%"), ("Toys", "5%")]

SPEND = [("1/1/2019", 101, D("50.50")), ("1/2/2019", 40, D("10.00")), ("2/1/2019", 200, D("80.25")), ("2/2/2019", 30, D("5.00"))]

SALES = [
    (1, 100, "1/1/2019", "Shirts", 2, D("100.25"), D("6.00"), "Used"),  # rounding tie 180.45 -> 180.5
    (1, 100, "1/1/2019", "Mugs", 1, D("50.00"), D("6.00"), "Clicked"),  # mixed statuses in one order
    (1, 100, "1/1/2019", "Toys", 1, D("20.00"), D("6.00"), "Not Used"),  # no coupon row: order keeps 2 taxed lines
    (2, 101, "1/1/2019", "Mugs", 3, D("10.00"), D("6.50"), "Used"),
    (2, 102, "1/15/2019", "Shirts", 1, D("40.00"), D("6.00"), "Used"),  # day with no spend row
    (3, 103, "2/1/2019", "Pads", 4, D("5.00"), D("6.00"), "Not Used"),  # no tax row; never redeems
    (4, 104, "2/1/2019", "Shirts", 1, D("100.00"), None, "Used"),  # null delivery; negative margin
    (4, 105, "2/2/2019", "Mugs", 1, D("0.00"), D("6.00"), "Used"),  # zero revenue for its day and code
    (4, 106, "2/1/2019", "Mugs", 1, D("20.00"), D("6.00"), None),  # null status pays full price
    (9, 107, "1/1/2019", "Shirts", 1, D("10.00"), D("6.00"), "Not Used"),  # unknown customer
]


def write_inputs(folder: str, **overrides) -> str:
    """Write the five tables (or ``overrides`` of them, as lists of tuples) as ``<table>.parquet`` files."""
    tables = {
        "order_lines": SALES,
        "shoppers": SHOPPERS,
        "coupon_offers": COUPONS,
        "ad_spend_daily": SPEND,
        "gst_rates": GST,
    }
    tables.update(overrides)
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        columns = list(zip(*rows)) if rows else [[] for _ in schema]
        table = pa.table({f.name: pa.array(list(col), type=f.type) for f, col in zip(schema, columns)}, schema=schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder
