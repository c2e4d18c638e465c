"""Reference SQL (DuckDB) for the cleaning jobs in :mod:`campaign_metrics.plans.cleaning`."""

from campaign_metrics.plans.sql_common import SALES, SEGMENT, SPEND

CLEAN_ORDER_LINES_SQL = f"""WITH {SALES}
SELECT CustomerID, Transaction_ID, Transaction_Date, Product_Category, Quantity, Avg_Price, Delivery_Charges,
       Coupon_Status, Transaction_Date_fmt, Month, Month_Num
FROM sales"""

CLEAN_AD_SPEND_SQL = f"""WITH {SPEND}
SELECT Date, Offline_Spend, Online_Spend, Date_fmt FROM spend"""

CLEAN_GST_RATES_SQL = """SELECT Product_Category, CAST(replace(GST, '%', '') AS INTEGER) AS GST_fmt FROM gst_rates"""

SEGMENT_SHOPPERS_SQL = f"""SELECT CustomerID, Gender, Location, Tenure_Months, {SEGMENT} AS tenure_segment FROM shoppers"""

REBUILD_DERIVED_TABLES_SQL = """
SELECT 'online_sales_fmt' AS table_name, count(*) AS row_count FROM order_lines
UNION ALL SELECT 'marketing_spend_fmt', count(*) FROM ad_spend_daily
UNION ALL SELECT 'tax_amount_fmt', count(*) FROM gst_rates
UNION ALL SELECT 'customers_segmented', count(*) FROM shoppers"""
