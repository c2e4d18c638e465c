"""Reference SQL (DuckDB) for the audit jobs in :mod:`campaign_metrics.plans.audits`."""

from campaign_metrics.plans.sql_common import SALES, SPEND

_DATE_OK = "regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime({c}, '%m/%d/%Y') IS NOT NULL"

VALIDATE_RAW_INPUTS_SQL = f"""
SELECT 'order_lines' AS table_name, 'Transaction_Date' AS column_name, Transaction_Date AS raw_value, count(*) AS row_count
FROM order_lines WHERE Transaction_Date IS NOT NULL AND NOT ({_DATE_OK.format(c="Transaction_Date")}) GROUP BY 3
UNION ALL
SELECT 'ad_spend_daily', 'Date', Date, count(*)
FROM ad_spend_daily WHERE Date IS NOT NULL AND NOT ({_DATE_OK.format(c="Date")}) GROUP BY 3
UNION ALL
SELECT 'gst_rates', 'GST', GST, count(*)
FROM gst_rates WHERE GST IS NOT NULL AND NOT regexp_full_match(GST, '[0-9]+%') GROUP BY 3"""

AUDIT_DROPPED_LINES_SQL = f"""WITH {SALES}, {SPEND},
flags AS (
    SELECT s.Transaction_Date_fmt IS NULL AS no_date,
           s.Transaction_Date_fmt IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM coupon_offers c WHERE c.Product_Category = s.Product_Category AND c.Month = s.Month)
               AS no_coupon_offer,
           NOT EXISTS (SELECT 1 FROM gst_rates g WHERE g.Product_Category = s.Product_Category) AS no_gst_rate,
           s.CustomerID IS NULL OR NOT EXISTS (SELECT 1 FROM shoppers p WHERE p.CustomerID = s.CustomerID)
               AS unknown_customer,
           s.Transaction_Date_fmt IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM spend d WHERE d.Date_fmt = s.Transaction_Date_fmt) AS no_spend_day
    FROM sales s
)
SELECT 'no_date' AS reason, count(*) FILTER (WHERE no_date) AS line_count FROM flags
UNION ALL SELECT 'no_coupon_offer', count(*) FILTER (WHERE no_coupon_offer) FROM flags
UNION ALL SELECT 'no_gst_rate', count(*) FILTER (WHERE no_gst_rate) FROM flags
UNION ALL SELECT 'unknown_customer', count(*) FILTER (WHERE unknown_customer) FROM flags
UNION ALL SELECT 'no_spend_day', count(*) FILTER (WHERE no_spend_day) FROM flags"""

AUDIT_DUPLICATE_KEYS_SQL = f"""WITH {SPEND},
keys AS (
    SELECT 'ad_spend_daily' AS table_name, strftime(Date_fmt, '%Y-%m-%d') AS key_value FROM spend
    UNION ALL SELECT 'gst_rates', Product_Category FROM gst_rates
    UNION ALL SELECT 'shoppers', CAST(CustomerID AS VARCHAR) FROM shoppers
    UNION ALL SELECT 'coupon_offers', Month || '|' || Product_Category FROM coupon_offers
)
SELECT table_name, key_value, count(*) AS row_count FROM keys
WHERE key_value IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""


def _profile(table: str, columns: list) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{kind}' AS data_type, count(*) AS row_count, "
        f"count(*) FILTER (WHERE {name} IS NULL) AS null_count FROM {table}"
        for name, kind in columns
    ]
    return "\nUNION ALL\n".join(parts)


PROFILE_INPUTS_SQL = "\nUNION ALL\n".join(
    [
        _profile(
            "order_lines",
            [
                ("CustomerID", "bigint"),
                ("Transaction_ID", "bigint"),
                ("Transaction_Date", "string"),
                ("Product_Category", "string"),
                ("Quantity", "int"),
                ("Avg_Price", "decimal(12,2)"),
                ("Delivery_Charges", "decimal(12,2)"),
                ("Coupon_Status", "string"),
            ],
        ),
        _profile(
            "shoppers",
            [("CustomerID", "bigint"), ("Gender", "string"), ("Location", "string"), ("Tenure_Months", "int")],
        ),
        _profile(
            "coupon_offers",
            [("Month", "string"), ("Product_Category", "string"), ("Coupon_Code", "string"), ("Discount_pct", "int")],
        ),
        _profile("ad_spend_daily", [("Date", "string"), ("Offline_Spend", "int"), ("Online_Spend", "decimal(12,2)")]),
        _profile("gst_rates", [("Product_Category", "string"), ("GST", "string")]),
    ]
)
