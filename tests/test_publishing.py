"""Commits, versions, quarantine and CSV folders. All rows are made up for the tests, malformed ones on purpose."""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from campaign_metrics.plans import cleaning, publishing, revenue
from campaign_metrics.plans.inputs import output_root
from campaign_metrics.sources import sinks
from campaign_metrics.sources.readers import read_csv, read_raw_inputs
from campaign_metrics.sources.schemas import INPUT_SCHEMAS
from campaign_metrics.sources.sinks import publish_tables, published_table
from tests.fixtures import SALES, SPEND, write_inputs

TABLES = ["order_lines", "shoppers", "coupon_offers", "ad_spend_daily", "gst_rates"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_stop_between_two_tables_leaves_the_last_ones(spark, scratch):
    old = {name: spark.range(n) for name, n in (("a", 1), ("b", 2))}
    publish_tables(old, scratch)
    failing = spark.range(3).selectExpr("if(id = 2, raise_error('stopped'), id) as id")
    with pytest.raises(Exception, match="stopped"):
        publish_tables({"a": spark.range(10), "b": failing}, scratch)
    assert [published_table(spark, scratch, name).count() for name in "ab"] == [1, 2]
    publish_tables({"a": spark.range(5)}, scratch)
    assert [published_table(spark, scratch, name).count() for name in "ab"] == [5, 2]


def test_a_table_may_replace_the_one_it_is_made_from(spark, scratch):
    publish_tables({"a": spark.range(3)}, scratch)
    publish_tables({"a": published_table(spark, scratch, "a").selectExpr("id + 1 as id")}, scratch)
    assert rows(published_table(spark, scratch, "a")) == [(1,), (2,), (3,)]


def test_versions_stay_and_hold_all_years_until_theirs(spark, scratch, monkeypatch):
    later = [(1, 300, "3/1/2021", "Shirts", 1, Decimal("1.00"), None, "Used"), (1, 301, None, "Shirts", 1, None, None, None)]
    folder, root = write_inputs(f"{scratch}/in", order_lines=SALES + later, ad_spend_daily=SPEND + [("5/5/2020", 1, None)]), f"{scratch}/out"
    sizes = lambda: {(r.version, r.table_name): (r.row_count, r.is_current) for r in publishing.publish_versions(spark, folder, root).collect()}

    # A stop after the first version leaves that one whole.
    commits = []
    with monkeypatch.context() as patch:
        patch.setattr(publishing, "commit", lambda *args: commits.append(args) or (sinks.commit(*args) if len(commits) == 1 else 1 / 0))
        with pytest.raises(ZeroDivisionError):
            sizes()
    base = os.path.join(output_root(spark, folder, root), "versions")
    assert published_table(spark, base, "online_sales_fmt", 2019).count() == 11

    first = sizes()
    assert {k: v for k, v in first.items() if k[1] in ("online_sales_fmt", "marketing_spend_fmt")} == {
        (2019, "online_sales_fmt"): (11, False), (2019, "marketing_spend_fmt"): (4, False),
        (2020, "online_sales_fmt"): (11, False), (2020, "marketing_spend_fmt"): (5, False),
        (2021, "online_sales_fmt"): (12, True), (2021, "marketing_spend_fmt"): (5, True),
    }
    assert sizes() == first
    current = published_table(spark, base, "online_sales_fmt", 2021)
    assert rows(current) == rows(cleaning.clean_order_lines(spark, folder, root))

    write_inputs(f"{scratch}/in", order_lines=SALES[:1] + [(1, 9, "1/1/2022", "Shirts", 1, None, None, None)])
    assert sizes()[2022, "online_sales_fmt"] == (2, True)
    assert published_table(spark, base, "online_sales_fmt", 2021).count() == 12


def test_years_are_written_side_by_side(spark, scratch, monkeypatch):
    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", {}, DataFrameWriter.parquet
    before = spark.conf.get(name)
    monkeypatch.setattr(publishing, "OPEN_FILES", 2)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: seen.update({path: int(spark.conf.get(name))}) or write(self, path))
    lines = [(1, i, f"1/1/{2018 + i % 3}", "Shirts", 1, None, None, None) for i in range(90)]  # more years than open files
    sizes = publishing.publish_versions(spark, write_inputs(f"{scratch}/in", order_lines=lines), f"{scratch}/out")
    assert sizes.where("is_current and table_name = 'online_sales_fmt'").first().row_count == 90
    assert [n for path, n in seen.items() if path.endswith("online_sales_fmt/rows")] == [2] and spark.conf.get(name) == before


def test_cleaning_accepted_rows_never_fails(spark, scratch):
    bad = [(1, 1, text, "Shirts", 1, None, None, None) for text in ("2/30/2019", "", " 1/1/2019", "1/1/2019\n", "1/1/2019x")]
    rates = [("Shirts", "18%"), ("Mugs", "12.5%"), ("Pads", "%"), ("Toys", None), ("Caps", "99999999999")]
    folder, root = write_inputs(f"{scratch}/in", order_lines=SALES + bad + bad[:1], gst_rates=rates), f"{scratch}/out"
    for _ in range(2):
        assert rows(publishing.quarantine_raw_inputs(spark, folder, root)) == [
            ("ad_spend_daily", 4, 0), ("gst_rates", 2, 3), ("order_lines", 10, 6),
        ]
    table = lambda name: published_table(spark, output_root(spark, folder, root), name)
    aside = table("order_lines_quarantined")
    assert rows(aside.drop("reason")) == sorted(bad + bad[:1], key=str)
    assert {r.reason for r in table("gst_rates_quarantined").collect()} == {f"malformed GST: '{t}'" for t in ("12.5%", "%", "99999999999")}
    accepted = f"{scratch}/accepted"
    for name in ("order_lines", "ad_spend_daily", "gst_rates"):
        table(f"{name}_accepted").write.parquet(f"{accepted}/{name}.parquet")
    read_raw_inputs(spark, folder).shoppers.write.parquet(f"{accepted}/shoppers.parquet")
    assert cleaning.rebuild_derived_tables(spark, accepted, root).count() == 4


def write_csv(folder, parquet_folder, **changed):
    """The tables of a folder as CSV with standard quoting: nulls are empty, empty text is a pair of quotes."""
    os.makedirs(folder)
    quoted = lambda v: "" if v is None else f'"{v.replace(chr(34), chr(34) * 2)}"' if isinstance(v, str) else str(v)
    for name in TABLES:
        table = pq.read_table(os.path.join(parquet_folder, f"{name}.parquet"))
        lines = [",".join(table.column_names), *(",".join(map(quoted, r.values())) for r in table.to_pylist())]
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as file:
            file.write(changed.get(name) or "\n".join(lines) + "\n")
    return folder


TEXTS = ["", " leading and trailing ", 'with "quotes", commas', "two\nlines", "back\\slash", "Café", "null", "'"]


def test_reports_run_on_csv_folders(spark, scratch):
    parquet = write_inputs(f"{scratch}/parquet")
    exports = write_csv(f"{scratch}/csv", parquet)
    assert revenue.monthly_roas(spark, exports).collect() == revenue.monthly_roas(spark, parquet).collect()


def test_imports_are_exact(spark, scratch):
    odd = [(None, i, t, t, None, Decimal("-1.50"), None, t) for i, t in enumerate(TEXTS)]
    parquet = write_inputs(f"{scratch}/parquet", order_lines=SALES + odd * 2)
    exports, root = write_csv(f"{scratch}/csv", parquet), f"{scratch}/out"
    figures = {(r.table_name, r.column_name): tuple(r)[2:] for r in publishing.import_csv_exports(spark, exports, root).collect()}
    assert figures["order_lines", "Coupon_Status"] == (26, 1, 11) and figures["order_lines", "CustomerID"] == (26, 16, 5)
    imported = publishing.imported_inputs(spark, exports, root)
    for name in TABLES:
        got, want = (getattr(read_raw_inputs(spark, folder), name) for folder in (imported, parquet))
        assert got.schema == want.schema and rows(got) == rows(want)


@pytest.mark.parametrize("text, shared", [('"Shirts, 5"" wide",x', True), ('5" wide,', True), ('"two\nlines",x', False), ('5" wide,"two\nlines"', False)])
def test_large_exports_are_shared_out_among_tasks(spark, scratch, text, shared):
    with open(f"{scratch}/rates.csv", "w") as file:
        file.write("Product_Category,GST\n" + "".join(f"category {i},18%\n" for i in range(5000)) + text + "\n")
    sizes = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, size in sizes.items():
            spark.conf.set(name, size)
        read = read_csv(spark, f"{scratch}/rates.csv", INPUT_SCHEMAS["gst_rates"])
        assert (read.rdd.getNumPartitions() > 1) == shared and len(set(rows(read))) == 5001
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)


@pytest.mark.parametrize(
    "text",
    [
        "Product_Category\nShirts\n",
        "Product_Category,Rate\nShirts,18%\n",
        "Product_Category,GST\nShirts,18%,more\n",
    ],
)
def test_headers_and_rows_that_do_not_fit_fail(spark, scratch, text):
    exports = write_csv(f"{scratch}/csv", write_inputs(f"{scratch}/parquet"), gst_rates=text)
    with pytest.raises(Exception):
        publishing.import_csv_exports(spark, exports, f"{scratch}/out")


@pytest.mark.parametrize("row", ["x,F,North,3", "1,F,North,3.5", "1,F,North,99999999999"])
def test_values_that_do_not_fit_fail(spark, scratch, row):
    text = f"CustomerID,Gender,Location,Tenure_Months\n{row}\n"
    exports = write_csv(f"{scratch}/csv", write_inputs(f"{scratch}/parquet"), shoppers=text)
    with pytest.raises(Exception, match="malformed"):
        publishing.import_csv_exports(spark, exports, f"{scratch}/out")


def test_a_missing_input_is_named(spark, scratch):
    with pytest.raises(Exception, match="order_lines.parquet"):
        revenue.monthly_roas(spark, scratch)
