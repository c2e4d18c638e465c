"""Reference SQL (DuckDB) for the jobs in :mod:`campaign_metrics.plans.publishing`."""

from campaign_metrics.plans.sql_common import SALES, SPEND

VALID_DATE = (
    "({0} IS NULL OR (regexp_full_match({0}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime({0}, '%m/%d/%Y') IS NOT NULL))"
)
VALID_RATE = (
    "(GST IS NULL OR (regexp_full_match(replace(GST, '%', ''), '[0-9]+') AND try_cast(replace(GST, '%', '') AS INTEGER) IS NOT NULL))"
)


def _split_counts(table: str, valid: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE {valid}) AS accepted_rows, "
        f"count(*) FILTER (WHERE NOT {valid}) AS quarantined_rows FROM {table}"
    )


QUARANTINE_RAW_INPUTS_SQL = " UNION ALL ".join(
    [
        _split_counts("order_lines", VALID_DATE.format("Transaction_Date")),
        _split_counts("ad_spend_daily", VALID_DATE.format("Date")),
        _split_counts("gst_rates", VALID_RATE),
    ]
)

PUBLISH_VERSIONS_SQL = f"""WITH {SALES}, {SPEND},
versions AS (
    SELECT CAST(year(Transaction_Date_fmt) AS INTEGER) AS version FROM sales WHERE Transaction_Date_fmt IS NOT NULL
    UNION SELECT CAST(year(Date_fmt) AS INTEGER) FROM spend WHERE Date_fmt IS NOT NULL
),
sizes AS (
    SELECT version, 'online_sales_fmt' AS table_name,
           (SELECT count(*) FROM sales WHERE coalesce(year(Transaction_Date_fmt), 0) <= version) AS row_count FROM versions
    UNION ALL SELECT version, 'marketing_spend_fmt',
           (SELECT count(*) FROM spend WHERE coalesce(year(Date_fmt), 0) <= version) FROM versions
    UNION ALL SELECT version, 'tax_amount_fmt', (SELECT count(*) FROM gst_rates) FROM versions
    UNION ALL SELECT version, 'customers_segmented', (SELECT count(*) FROM shoppers) FROM versions
)
SELECT version, table_name, row_count, version = (SELECT max(version) FROM versions) AS is_current FROM sizes"""
