"""The reports on daily spend restated for DuckDB, over the raw inputs as views."""

from campaign_metrics.plans.sql_common import ELIGIBLE, REVENUE, SALES, SEGMENT, SPEND, TAX, TAXED

DAYS = """spend_days AS (
    SELECT Date_fmt AS day, coalesce(sum(Online_Spend), 0) AS online, coalesce(sum(Offline_Spend), 0) AS offline
    FROM spend WHERE Date_fmt IS NOT NULL GROUP BY 1
)"""

COUPON_ROAS_SQL = f"""
WITH {SALES}, {SPEND}, {TAX}, {ELIGIBLE}, {TAXED},
entries AS (
    SELECT t.Coupon_Code, t.r,
           CASE WHEN b.R > 0 THEN CAST(b.Online_Spend AS DOUBLE) * t.r / b.R ELSE 0 END AS online,
           CASE WHEN b.R > 0 THEN CAST(b.Offline_Spend AS DOUBLE) * t.r / b.R ELSE 0 END AS offline
    FROM taxed t LEFT JOIN spend_base b ON t.Transaction_Date_fmt = b.Date_fmt
    WHERE t.Coupon_Status = 'Used'
)
SELECT Coupon_Code, sum(r) AS revenue, coalesce(sum(online), 0) AS online_spend, coalesce(sum(offline), 0) AS offline_spend,
       CAST(sum(r) AS DOUBLE) / nullif(coalesce(sum(online), 0) + coalesce(sum(offline), 0), 0) AS roas
FROM entries GROUP BY 1
"""

SEGMENT_ROAS_SQL = f"""
WITH {SALES}, {SPEND}, {ELIGIBLE}, {DAYS},
cells AS (
    SELECT {SEGMENT} AS tenure_segment, Gender, Transaction_Date_fmt AS day, sum(coalesce({REVENUE}, 0)) AS revenue
    FROM eligible JOIN shoppers USING (CustomerID) GROUP BY 1, 2, 3
),
totals AS (SELECT day, sum(revenue) AS total FROM cells GROUP BY 1)
SELECT tenure_segment, Gender, CAST(year(c.day) AS INTEGER) AS Year, sum(revenue) AS revenue,
       coalesce(sum(CASE WHEN total > 0 THEN CAST(online + offline AS DOUBLE) * revenue / total END), 0) AS ad_spend,
       CAST(sum(revenue) AS DOUBLE)
           / nullif(coalesce(sum(CASE WHEN total > 0 THEN CAST(online + offline AS DOUBLE) * revenue / total END), 0), 0) AS roas
FROM cells c JOIN totals t ON c.day = t.day LEFT JOIN spend_days s ON c.day = s.day GROUP BY 1, 2, 3
"""

CHANNEL_REVENUE_SHARE_SQL = f"""
WITH {SALES}, {SPEND}, {ELIGIBLE}, {DAYS},
lines AS (
    SELECT Month, coalesce({REVENUE}, 0) AS revenue, coalesce(sign(online - offline), 0) AS lead
    FROM eligible LEFT JOIN spend_days ON Transaction_Date_fmt = day
),
months AS (
    SELECT Month, sum(CASE WHEN lead = 1 THEN revenue ELSE 0 END) AS online_revenue,
           sum(CASE WHEN lead = -1 THEN revenue ELSE 0 END) AS offline_revenue,
           sum(CASE WHEN lead = 0 THEN revenue ELSE 0 END) AS other_revenue, sum(revenue) AS total
    FROM lines GROUP BY 1
)
SELECT Month, online_revenue, offline_revenue, other_revenue,
       CAST(online_revenue AS DOUBLE) / nullif(total, 0) AS online_share,
       CAST(offline_revenue AS DOUBLE) / nullif(total, 0) AS offline_share
FROM months
"""
