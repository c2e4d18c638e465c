"""Approximate distinct counts stay within 2% of the exact counts, group by group."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from campaign_metrics.operators.eligibility import attach_coupons
from campaign_metrics.plans import audience, revenue
from campaign_metrics.plans.inputs import load_clean_inputs


@pytest.fixture(scope="module")
def inputs(data_root):
    return os.path.join(data_root, "sf0.01")


def _within(approx: dict, exact: dict, tolerance: float = 0.02) -> None:
    assert approx.keys() == exact.keys()
    for key, value in exact.items():
        assert abs(approx[key] - value) <= tolerance * value, (key, approx[key], value)


def test_monthly_orders(spark, inputs):
    approx = {r.Month: r.order_count for r in revenue.approx_monthly_orders(spark, inputs).collect()}
    exact = {r.Month: r.order_count for r in revenue.monthly_orders(spark, inputs).collect()}
    _within(approx, exact)


def test_segment_buyers(spark, inputs):
    approx = revenue.approx_segment_buyers(spark, inputs).collect()
    exact = revenue.segment_revenue_matched(spark, inputs).collect()

    def key(r):
        return (r.tenure_segment, r.Gender, r.Year)

    _within({key(r): r.customer_count for r in approx}, {key(r): r.customer_count for r in exact})
    assert {key(r): r.revenue_after_disc for r in approx} == {key(r): r.revenue_after_disc for r in exact}


def test_location_buyers(spark, inputs):
    t = load_clean_inputs(spark, inputs)
    exact = (
        attach_coupons(t.sales, t.coupons)
        .join(t.customers, "CustomerID")
        .groupBy(F.year("Transaction_Date_fmt").alias("Year"), "Location")
        .agg(F.count_distinct("CustomerID").alias("n"))
    )
    approx = revenue.approx_location_buyers(spark, inputs).collect()
    _within({(r.Year, r.Location): r.customer_count for r in approx}, {(r.Year, r.Location): r.n for r in exact.collect()})


def test_audience_size(spark, inputs):
    approx = audience.approx_audience_size(spark, inputs).first().customer_count
    exact = audience.audience_size(spark, inputs).first().customer_count
    assert abs(approx - exact) <= 0.02 * exact


def test_empty_audience_estimates_zero(spark, scratch):
    from tests.fixtures import write_inputs

    folder = write_inputs(scratch, order_lines=[])
    assert audience.approx_audience_size(spark, folder).first().customer_count == 0
