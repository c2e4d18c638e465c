"""Jobs that load, split and publish whole tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_metrics.operators.cleaning import clean_sales, clean_spend, clean_tax, segment_customers
from campaign_metrics.operators.quarantine import CHECKS, accepted, quarantined
from campaign_metrics.plans.cleaning import CUSTOMERS_TABLE, SALES_TABLE, SPEND_TABLE, TAX_TABLE
from campaign_metrics.plans.inputs import output_root
from campaign_metrics.sources.readers import input_path, read_input, read_source
from campaign_metrics.sources.schemas import INPUT_SCHEMAS
from campaign_metrics.sources.sinks import commit, commit_log, new_folder, publish_tables, published_folders, published_table

UNDATED = 0  # the year under which rows without a date are stored
SLICE = "year_of_row"
# Files that a task keeps open, one per year; a task with more years than this sorts its rows.
OPEN_FILES = 16


def _row_count(df: DataFrame, **labels: Column) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(*[v.alias(k) for k, v in labels.items()], "row_count")


def quarantine_raw_inputs(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Split each input that is parsed into accepted and quarantined rows; return how many there are of both.

    They are published together, as ``<input>_accepted`` and ``<input>_quarantined``. Cleaning the accepted rows
    never fails, and the quarantined ones say what is wrong with them.
    """
    tables = {}
    for name in CHECKS:
        rows = read_input(spark, input_dir, name)
        tables |= {f"{name}_accepted": accepted(rows, name), f"{name}_quarantined": quarantined(rows, name)}
    written = publish_tables(tables, output_root(spark, input_dir, root))
    count = lambda df, name: df.agg(F.count(F.lit(1)).alias(name))
    counts = [
        count(written[f"{name}_accepted"], "accepted_rows").select(
            F.lit(name).alias("table_name"),
            "accepted_rows",
            count(written[f"{name}_quarantined"], "quarantined_rows").scalar().alias("quarantined_rows"),
        )
        for name in CHECKS
    ]
    return reduce(DataFrame.unionByName, counts)


def import_csv_exports(spark: SparkSession, exports_dir: str, root: str | None = None) -> DataFrame:
    """Load the shop's five CSV exports and publish them as typed tables; return figures on each column.

    A value that doesn't fit its column or a header that differs fails the job, and the last import stays. Reports
    run on the folder that :func:`imported_inputs` names.
    """
    exports = {name: read_source(spark, name, input_path(exports_dir, name, "csv"), "csv") for name in INPUT_SCHEMAS}
    written = publish_tables(exports, output_root(spark, exports_dir, root))

    def figures(name: str, df: DataFrame) -> DataFrame:
        counts = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in df.columns],
            *[F.count_distinct(c).alias(f"{c}_values") for c in df.columns],
        )
        columns = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                "row_count",
                F.col(f"{c}_nulls").alias("null_count"),
                F.col(f"{c}_values").alias("distinct_values"),
            )
            for c in df.columns
        ]
        return counts.select(F.inline(F.array(*columns)))

    return reduce(DataFrame.unionByName, [figures(name, df) for name, df in written.items()])


def imported_inputs(spark: SparkSession, exports_dir: str, root: str | None = None) -> str:
    """The input folder that holds the last import of ``exports_dir``."""
    folders = published_folders(spark, output_root(spark, exports_dir, root))
    return os.path.dirname(folders["order_lines"][0])


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Change a setting of the session for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _write_by_year(df: DataFrame, day: str | None, folder: str, name: str) -> dict[int, str]:
    """Write ``df`` once, split by the year of ``day`` if given; return each part's folder by year.

    Tasks write all years side by side, as sorting their rows by year would take memory for all of them.
    """
    path = os.path.join(folder, name)
    # An empty part keeps the columns of a table without rows.
    df.limit(0).write.parquet(f"{path}/empty")
    year = F.coalesce(F.year(day), F.lit(UNDATED)) if day else F.lit(UNDATED)
    with _setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
        df.withColumn(SLICE, year).write.partitionBy(SLICE).parquet(f"{path}/rows")
    years = [r[0] for r in df.sparkSession.read.parquet(f"{path}/rows").select(SLICE).distinct().collect()]
    return {-1: f"{path}/empty"} | {y: f"{path}/rows/{SLICE}={y}" for y in years}


def publish_versions(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Publish the four derived tables as they stood at the end of each year of data; return the size of every version.

    A version is named by its year. It holds the order lines and ad spend up to then and those without a date, and
    all tax rates and customers. Rows are written once, by year, and a version is a list of years, so many versions take
    little more room than one. Readers see all four tables of a version or none. A version that is published already
    stays as it is, so figures can be reproduced; later corrections of its years come with the next version.
    """
    base = os.path.join(output_root(spark, input_dir, root), "versions")
    sales = clean_sales(read_input(spark, input_dir, "order_lines"))
    spend = clean_spend(read_input(spark, input_dir, "ad_spend_daily"))
    days = sales.select(F.year("Transaction_Date_fmt").alias("year")).union(spend.select(F.year("Date_fmt")))
    years = sorted(r["year"] for r in days.where("year is not null").distinct().collect())
    published = {r["version"] for r in commit_log(spark, base).select("version").distinct().collect()}
    if set(years) - published:
        folder = new_folder(base)
        parts = {
            SALES_TABLE: _write_by_year(sales, "Transaction_Date_fmt", folder, SALES_TABLE),
            SPEND_TABLE: _write_by_year(spend, "Date_fmt", folder, SPEND_TABLE),
            TAX_TABLE: _write_by_year(clean_tax(read_input(spark, input_dir, "gst_rates")), None, folder, TAX_TABLE),
            CUSTOMERS_TABLE: _write_by_year(
                segment_customers(read_input(spark, input_dir, "shoppers")), None, folder, CUSTOMERS_TABLE
            ),
        }
        for version in years:
            if version not in published:
                tables = {name: [path for year, path in found.items() if year <= version] for name, found in parts.items()}
                commit(spark, base, tables, version)
    sizes = [
        _row_count(
            published_table(spark, base, name, version),
            version=F.lit(version),
            table_name=F.lit(name),
            is_current=F.lit(version == years[-1]),
        ).select("version", "table_name", "row_count", "is_current")
        for version in years
        for name in (SALES_TABLE, SPEND_TABLE, TAX_TABLE, CUSTOMERS_TABLE)
    ]
    empty = spark.createDataFrame([], "version int, table_name string, row_count long, is_current boolean")
    return reduce(DataFrame.unionByName, sizes, empty)
