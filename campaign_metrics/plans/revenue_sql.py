"""Reference SQL (DuckDB) for the revenue, spend, order and ROAS jobs in :mod:`campaign_metrics.plans.revenue`."""

from campaign_metrics.plans.sql_common import (
    ELIGIBLE,
    ELIGIBLE_BY_CATEGORY,
    MONTH_ORDERS,
    MONTH_SPEND,
    REVENUE,
    SALES,
    SEGMENT,
    SPEND,
    YEAR_SHARE,
    exact_ratio_sql,
)

ELIGIBLE_LINES_SQL = f"""WITH {SALES}, {ELIGIBLE}
SELECT CustomerID, Transaction_ID, Transaction_Date_fmt, Month, Product_Category, Quantity, Avg_Price,
       Delivery_Charges, Coupon_Status, Coupon_Code, Discount_pct
FROM eligible"""

ELIGIBLE_LINES_BY_CATEGORY_SQL = f"""WITH {SALES}, {ELIGIBLE_BY_CATEGORY}
SELECT CustomerID, Transaction_ID, Transaction_Date_fmt, Month, Product_Category, Quantity, Avg_Price,
       Coupon_Status, offer_month, Coupon_Code, Discount_pct
FROM eligible_any"""

PRICED_LINES_SQL = f"""WITH {SALES}, {ELIGIBLE}
SELECT Transaction_ID, CustomerID, Transaction_Date_fmt, Product_Category, Coupon_Status, Coupon_Code, Discount_pct,
       CAST({REVENUE} AS DECIMAL(38,4)) AS revenue_after_discount,
       CAST(CASE WHEN Coupon_Status = 'Used' THEN Avg_Price * Quantity * Discount_pct * 0.01 ELSE 0 END AS DECIMAL(38,4))
           AS discount_amount
FROM eligible"""

REVENUE_BY_MONTH_SQL = f"""WITH {SALES}, {ELIGIBLE}
SELECT Month, Month_Num, CAST(sum({REVENUE}) AS DECIMAL(38,4)) AS revenue_after_coupon
FROM eligible GROUP BY Month, Month_Num"""

REVENUE_BY_YEAR_LOCATION_SQL = f"""WITH {SALES}, {ELIGIBLE}
SELECT CAST(year(e.Transaction_Date_fmt) AS INTEGER) AS Year, s.Location,
       CAST(sum({REVENUE}) AS DECIMAL(38,4)) AS revenue, count(*) AS line_count
FROM eligible e JOIN shoppers s ON e.CustomerID = s.CustomerID
GROUP BY 1, 2"""

MONTHLY_SPEND_SQL = f"""WITH {SPEND}, {MONTH_SPEND}
SELECT Month, Month_Num, Offline_Spend, Online_Spend FROM month_spend"""

ANNUAL_SPEND_SHARE_SQL = f"""WITH {SPEND}, {YEAR_SHARE}
SELECT Year, ad_spend FROM year_share"""

MONTHLY_ORDERS_SQL = f"""WITH {SALES}, {MONTH_ORDERS}
SELECT Month, Month_Num, order_count FROM month_orders"""

COUPON_USAGE_SQL = f"""WITH {SALES}, {ELIGIBLE}
SELECT Coupon_Code, count(*) FILTER (WHERE Coupon_Status = 'Used') AS coupon_used_count, count(*) AS transaction_count
FROM eligible GROUP BY Coupon_Code"""

ORDER_STATUS_COUNTS_SQL = f"""WITH {SALES}, {ELIGIBLE}
SELECT e.Transaction_ID, e.CustomerID, e.Coupon_Status,
       count(e.Transaction_ID) AS transaction_count, count(e.Coupon_Status) AS status_count
FROM eligible e JOIN shoppers s ON e.CustomerID = s.CustomerID
GROUP BY 1, 2, 3"""

MONTHLY_ROAS_SQL = f"""WITH {SALES}, {SPEND}, {ELIGIBLE}, {MONTH_SPEND},
month_revenue AS (SELECT Month, Month_Num, sum({REVENUE}) AS revenue FROM eligible GROUP BY 1, 2)
SELECT r.Month,
       {exact_ratio_sql("r.revenue", 4, "m.Offline_Spend", 0, 2)} AS roas_offline,
       {exact_ratio_sql("r.revenue", 4, "m.Online_Spend", 2, 2)} AS roas_online
FROM month_revenue r JOIN month_spend m ON r.Month = m.Month AND r.Month_Num = m.Month_Num
ORDER BY r.Month_Num"""


def _location_roas_sql(lines: str, source: str) -> str:
    return f"""WITH {SALES}, {SPEND}, {lines}, {YEAR_SHARE},
loc_revenue AS (
    SELECT CAST(year(e.Transaction_Date_fmt) AS INTEGER) AS Year, s.Location, round(sum({REVENUE}), 2) AS revenue
    FROM {source} e JOIN shoppers s ON e.CustomerID = s.CustomerID GROUP BY 1, 2
)
SELECT r.Year, r.Location, {exact_ratio_sql("r.revenue", 2, "y.ad_spend", 2, 6)} AS roas
FROM loc_revenue r JOIN year_share y ON r.Year = y.Year"""


LOCATION_ROAS_SQL = _location_roas_sql(ELIGIBLE_BY_CATEGORY, "eligible_any")
LOCATION_ROAS_MATCHED_SQL = _location_roas_sql(ELIGIBLE, "eligible")


def _segment_revenue_sql(lines: str, source: str) -> str:
    return f"""WITH {SALES}, {lines}
SELECT {SEGMENT} AS tenure_segment, s.Gender, CAST(year(e.Transaction_Date_fmt) AS INTEGER) AS Year,
       count(DISTINCT e.CustomerID) AS customer_count,
       CAST(round(sum({REVENUE}), 2) AS DECIMAL(38,2)) AS revenue_after_disc
FROM {source} e JOIN shoppers s ON e.CustomerID = s.CustomerID
GROUP BY 1, 2, 3
ORDER BY revenue_after_disc DESC NULLS FIRST"""


SEGMENT_REVENUE_SQL = _segment_revenue_sql(ELIGIBLE_BY_CATEGORY, "eligible_any")
SEGMENT_REVENUE_MATCHED_SQL = _segment_revenue_sql(ELIGIBLE, "eligible")

COST_PER_ORDER_SQL = f"""WITH {SALES}, {SPEND}, {MONTH_SPEND}, {MONTH_ORDERS}
SELECT o.Month, CAST(m.Offline_Spend // o.order_count AS BIGINT) AS Offline_CPO,
       {exact_ratio_sql("m.Online_Spend", 2, "o.order_count", 0, 2)} AS Online_CPO
FROM month_orders o JOIN month_spend m ON o.Month = m.Month AND o.Month_Num = m.Month_Num
ORDER BY o.Month_Num"""

COST_PER_ORDER_EXACT_SQL = f"""WITH {SALES}, {SPEND}, {MONTH_SPEND}, {MONTH_ORDERS}
SELECT o.Month,
       {exact_ratio_sql("m.Offline_Spend", 0, "o.order_count", 0, 2)} AS Offline_CPO,
       {exact_ratio_sql("m.Online_Spend", 2, "o.order_count", 0, 2)} AS Online_CPO
FROM month_orders o JOIN month_spend m ON o.Month = m.Month AND o.Month_Num = m.Month_Num
ORDER BY o.Month_Num"""

MONTHLY_EFFICIENCY_SQL = f"""WITH {SALES}, {SPEND}, {ELIGIBLE},
rev AS (
    SELECT CAST(year(Transaction_Date_fmt) AS INTEGER) AS Year, Month, Month_Num, sum({REVENUE}) AS revenue
    FROM eligible GROUP BY 1, 2, 3
),
ord AS (
    SELECT CAST(year(Transaction_Date_fmt) AS INTEGER) AS Year, Month, Month_Num, count(DISTINCT Transaction_ID) AS orders
    FROM sales WHERE Transaction_Date_fmt IS NOT NULL GROUP BY 1, 2, 3
),
spn AS (
    SELECT CAST(year(Date_fmt) AS INTEGER) AS Year, strftime(Date_fmt, '%b') AS Month,
           sum(Offline_Spend) AS offline, sum(Online_Spend) AS online
    FROM spend WHERE Date_fmt IS NOT NULL GROUP BY 1, 2
)
SELECT r.Year, r.Month,
       {exact_ratio_sql("r.revenue", 4, "p.offline", 0, 2)} AS roas_offline,
       {exact_ratio_sql("r.revenue", 4, "p.online", 2, 2)} AS roas_online,
       {exact_ratio_sql("p.offline", 0, "o.orders", 0, 2)} AS Offline_CPO,
       {exact_ratio_sql("p.online", 2, "o.orders", 0, 2)} AS Online_CPO
FROM rev r JOIN ord o ON r.Year = o.Year AND r.Month = o.Month JOIN spn p ON r.Year = p.Year AND r.Month = p.Month
ORDER BY r.Year, r.Month_Num"""

LOCATION_EXTREMES_SQL = f"""WITH roas AS ({LOCATION_ROAS_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Year ORDER BY roas DESC NULLS LAST, Location ASC NULLS LAST) AS top_rank,
              row_number() OVER (PARTITION BY Year ORDER BY roas ASC NULLS LAST, Location ASC NULLS LAST) AS bottom_rank
    FROM roas
)
SELECT Year, 'top' AS side, CAST(top_rank AS INTEGER) AS rank, Location, roas FROM ranked WHERE top_rank <= 2
UNION ALL
SELECT Year, 'bottom' AS side, CAST(bottom_rank AS INTEGER) AS rank, Location, roas FROM ranked WHERE bottom_rank <= 2"""
