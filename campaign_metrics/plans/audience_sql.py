"""Reference SQL (DuckDB) for the audience jobs in :mod:`campaign_metrics.plans.audience`."""

from campaign_metrics.plans.sql_common import AUDIENCE, ELIGIBLE, SALES, SEGMENT

REMARKETING_AUDIENCE_SQL = f"""WITH {SALES}, {ELIGIBLE}, {AUDIENCE}
SELECT CustomerID FROM audience"""

NEVER_REDEEMED_SQL = f"""WITH {SALES}, {ELIGIBLE}, {AUDIENCE}
SELECT a.CustomerID FROM audience a
WHERE NOT EXISTS (SELECT 1 FROM eligible e WHERE e.CustomerID = a.CustomerID AND e.Coupon_Status = 'Used')"""

AUDIENCE_SIZE_SQL = f"""WITH {SALES}, {ELIGIBLE}, {AUDIENCE}
SELECT count(*) AS customer_count FROM audience"""

AUDIENCE_PROFILE_SQL = f"""WITH {SALES}, {ELIGIBLE}, {AUDIENCE}
SELECT s.CustomerID, s.Gender, s.Location, s.Tenure_Months, {SEGMENT} AS tenure_segment
FROM shoppers s WHERE s.CustomerID IN (SELECT CustomerID FROM audience)"""

AUDIENCE_BY_LOCATION_SQL = f"""WITH profile AS ({AUDIENCE_PROFILE_SQL})
SELECT Location, tenure_segment, count(DISTINCT CustomerID) AS customer_count FROM profile GROUP BY 1, 2"""

CUSTOMER_COUPON_HISTORY_SQL = f"""WITH {SALES}, {ELIGIBLE}
SELECT e.CustomerID, count(*) AS eligible_lines,
       count(*) FILTER (WHERE e.Coupon_Status = 'Used') AS used_lines,
       count(*) FILTER (WHERE e.Transaction_ID IS NOT NULL AND e.Coupon_Status IS NOT NULL AND e.Coupon_Status <> 'Used')
           AS skipped_lines,
       min(e.Transaction_Date_fmt) AS first_date, max(e.Transaction_Date_fmt) AS last_date
FROM eligible e JOIN shoppers s ON e.CustomerID = s.CustomerID
GROUP BY e.CustomerID"""

SEGMENT_COUNTS_SQL = f"""SELECT {SEGMENT} AS tenure_segment, Gender, Location, count(*) AS customer_count
FROM shoppers GROUP BY 1, 2, 3"""

REMARKETING_OFFERS_SQL = f"""WITH {SALES}, {ELIGIBLE}, {AUDIENCE},
campaign AS (
    SELECT strftime(max(Transaction_Date_fmt) + INTERVAL 1 MONTH, '%b') AS Month
    FROM (SELECT date_trunc('month', Transaction_Date_fmt) AS Transaction_Date_fmt FROM sales)
),
counts AS (
    SELECT CustomerID, s.Product_Category, Coupon_Code, Discount_pct, count(*) AS line_count
    FROM sales s JOIN (SELECT DISTINCT * FROM coupon_offers WHERE Month = (SELECT Month FROM campaign)) o
        ON s.Product_Category = o.Product_Category
    GROUP BY ALL
),
best AS (
    SELECT * FROM counts
    QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY line_count DESC, Discount_pct DESC, Product_Category) = 1
)
SELECT a.CustomerID, (SELECT Month FROM campaign) AS Month, Product_Category, Coupon_Code, Discount_pct,
       coalesce(line_count, 0) AS line_count
FROM audience a LEFT JOIN best b ON a.CustomerID = b.CustomerID"""

COUPON_COHORT_RETENTION_SQL = f"""WITH {SALES},
lines AS (
    SELECT s.CustomerID, Transaction_Date_fmt AS day, Coupon_Status = 'Used' AND Coupon_Code IS NOT NULL AS redeemed
    FROM sales s JOIN shoppers USING (CustomerID)
    LEFT JOIN coupon_offers c ON s.Product_Category = c.Product_Category AND s.Month = c.Month
    WHERE Transaction_Date_fmt IS NOT NULL
),
firsts AS (SELECT CustomerID, min(day) AS first_day FROM lines GROUP BY 1),
customers AS (
    SELECT CustomerID, date_trunc('month', first_day) AS cohort_month,
           coalesce(bool_or(redeemed) FILTER (WHERE day = first_day), false) AS won_with_coupon
    FROM lines JOIN firsts USING (CustomerID) GROUP BY 1, 2
),
sizes AS (SELECT cohort_month, won_with_coupon, count(*) AS cohort_size FROM customers GROUP BY 1, 2)
SELECT CAST(cohort_month AS DATE) AS cohort_month, won_with_coupon,
       CAST(date_diff('month', cohort_month, date_trunc('month', day)) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT CustomerID) AS active_customers, count(DISTINCT CustomerID) / cohort_size AS retention
FROM lines JOIN customers USING (CustomerID) JOIN sizes USING (cohort_month, won_with_coupon)
GROUP BY 1, 2, 3, 4"""
