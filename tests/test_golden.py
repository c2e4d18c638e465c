"""Reports over the hand-built fixture, against values worked out by hand with exact fractions."""

from __future__ import annotations

from decimal import Decimal

import pytest

from campaign_metrics.plans import audience, audits, cleaning, coupons, revenue
from tests.fixtures import write_inputs

D = Decimal


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return write_inputs(str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_segments(spark, inputs):
    got = {r.CustomerID: r.tenure_segment for r in cleaning.segment_shoppers(spark, inputs).collect()}
    assert got == {1: "New", 2: "Established", 3: "Established", 4: "Loyal", 5: "Loyal"}


def test_revenue_by_month(spark, inputs):
    got = {r.Month: r.revenue_after_coupon for r in revenue.revenue_by_month(spark, inputs).collect()}
    assert got == {"Jan": D("303.45"), "Feb": D("120.00")}


def test_monthly_spend(spark, inputs):
    assert sorted(rows(revenue.monthly_spend(spark, inputs)), key=lambda r: r[1]) == [
        ("Jan", 1, 141, D("60.50")),
        ("Feb", 2, 230, D("85.25")),
    ]


def test_annual_spend_share(spark, inputs):
    assert rows(revenue.annual_spend_share(spark, inputs)) == [(2019, D("103.35"))]


def test_monthly_roas_in_month_order(spark, inputs):
    assert rows(revenue.monthly_roas(spark, inputs)) == [("Jan", D("2.15"), D("5.02")), ("Feb", D("0.52"), D("1.41"))]


def test_location_roas_pairs_every_offer_of_the_category(spark, inputs):
    got = sorted(rows(revenue.location_roas(spark, inputs)))
    assert got == [(2019, "North", D("5.417030")), (2019, "South", D("0.387034")), (2019, "West", D("2.031930"))]


def test_location_roas_matched(spark, inputs):
    got = sorted(rows(revenue.location_roas_matched(spark, inputs)))
    assert got == [(2019, "North", D("2.839381")), (2019, "South", D("0.193517")), (2019, "West", D("0.967586"))]


def test_segment_revenue_highest_first(spark, inputs):
    assert rows(revenue.segment_revenue(spark, inputs)) == [
        ("New", "F", 2019, 1, D("440.85")),
        ("Loyal", "M", 2019, 1, D("210.00")),
        ("Established", "M", 2019, 1, D("119.00")),
        ("Established", "F", 2019, 1, D("40.00")),
    ]


def test_segment_revenue_matched(spark, inputs):
    assert rows(revenue.segment_revenue_matched(spark, inputs)) == [
        ("New", "F", 2019, 1, D("230.45")),
        ("Loyal", "M", 2019, 1, D("100.00")),
        ("Established", "M", 2019, 1, D("63.00")),
        ("Established", "F", 2019, 1, D("20.00")),
    ]


def test_cost_per_order(spark, inputs):
    assert rows(revenue.cost_per_order(spark, inputs)) == [("Jan", 35, D("15.13")), ("Feb", 57, D("21.31"))]
    assert rows(revenue.cost_per_order_exact(spark, inputs)) == [
        ("Jan", D("35.25"), D("15.13")),
        ("Feb", D("57.50"), D("21.31")),
    ]


def test_monthly_efficiency(spark, inputs):
    assert rows(revenue.monthly_efficiency(spark, inputs)) == [
        (2019, "Jan", D("2.15"), D("5.02"), D("35.25"), D("15.13")),
        (2019, "Feb", D("0.52"), D("1.41"), D("57.50"), D("21.31")),
    ]


def test_redemption_rate_highest_first(spark, inputs):
    got = rows(coupons.redemption_rate(spark, inputs))
    assert got[:2] == [("TEE20", D("1.00")), ("TEE10", D("0.67"))]
    assert sorted(got[2:4]) == [("MUG10", D("0.50")), ("MUG20", D("0.50"))]
    assert got[4] == ("PAD20", D("0.00"))


def test_coupon_profit_sorted_by_margin_text(spark, inputs):
    assert rows(coupons.coupon_profit(spark, inputs)) == [
        ("MUG20", "20%", 1, D("0.0"), D("-6.00"), "%"),
        ("TEE20", "20%", 1, D("80.0"), D("-158.60"), "-198.25%"),
        ("TEE10", "10%", 2, D("216.5"), D("66.20"), "30.58%"),
        ("MUG10", "10%", 1, D("27.0"), D("2.50"), "9.26%"),
    ]


def test_discount_profit_from_lines(spark, inputs):
    assert rows(coupons.discount_profit(spark, inputs)) == [
        ("20%", 2, D("80.0"), D("-164.60"), "-205.75%"),
        ("10%", 3, D("243.5"), D("68.80"), "28.25%"),
    ]


def test_coupon_profit_numeric_nulls_last(spark, inputs):
    got = [(r.Coupon_Code, r.profit_margin) for r in coupons.coupon_profit_numeric(spark, inputs).collect()]
    assert got == [("TEE20", D("-198.25")), ("MUG10", D("9.26")), ("TEE10", D("30.58")), ("MUG20", None)]


def test_coupon_family_margins(spark, inputs):
    got = sorted(rows(coupons.coupon_family_margins(spark, inputs)))
    assert got == [("MUG", 2, D("9.26"), D("9.26")), ("TEE", 2, D("-198.25"), D("30.58"))]


def test_remarketing_lists(spark, inputs):
    assert sorted(r.CustomerID for r in audience.remarketing_audience(spark, inputs).collect()) == [1, 3]
    assert [r.CustomerID for r in audience.never_redeemed(spark, inputs).collect()] == [3]
    assert rows(audience.audience_size(spark, inputs)) == [(2,)]


def test_location_extremes(spark, inputs):
    got = {(r.side, r.rank): r.Location for r in revenue.location_extremes(spark, inputs).collect()}
    assert got == {("top", 1): "North", ("top", 2): "West", ("bottom", 1): "South", ("bottom", 2): "West"}


def test_order_line_counts_cover_all_taxed_statuses(spark, inputs):
    counts = {(r.Transaction_ID, r.Coupon_Code): r.transaction_line_count for r in coupons.taxed_lines(spark, inputs).collect()}
    # Order 100 keeps its Shirts and Mugs lines; the Toys line has no offer.
    assert counts[(100, "TEE10")] == 2 and counts[(100, "MUG10")] == 2


def test_daily_spend_base(spark, inputs):
    got = {r.Date_fmt.isoformat(): r.total_daily_revenue for r in coupons.daily_spend_base(spark, inputs).collect()}
    assert got == {"2019-01-01": D("267.5"), "2019-01-02": D("0.0"), "2019-02-01": D("100.0"), "2019-02-02": D("0.0")}


def test_order_status_counts(spark, inputs):
    # One line each: order 100 has two statuses with an offer, and order 107 belongs to an unknown customer.
    used = [(100, 1), (101, 2), (102, 2), (104, 4), (105, 4)]
    want = [(*who, "Used", 1, 1) for who in used] + [(100, 1, "Clicked", 1, 1), (103, 3, "Not Used", 1, 1), (106, 4, None, 1, 0)]
    assert sorted(rows(revenue.order_status_counts(spark, inputs)), key=str) == sorted(want, key=str)


def test_repeated_customer_ids_are_never_broadcast(spark, inputs, capsys):
    revenue.order_status_counts(spark, inputs).explain()
    assert capsys.readouterr().out.count("BroadcastHashJoin") == 1  # the offers


def test_profile_inputs(spark, inputs):
    got = {(r.table_name, r.column_name): (r.data_type, r.row_count, r.null_count) for r in audits.profile_inputs(spark, inputs).collect()}
    assert len(got) == 8 + 4 + 4 + 3 + 2
    assert got["order_lines", "Delivery_Charges"] == ("decimal(12,2)", 10, 1)
    assert {k: v[2] for k, v in got.items() if v[2]} == {("order_lines", "Delivery_Charges"): 1, ("order_lines", "Coupon_Status"): 1}


def test_unallocated_spend(spark, inputs):
    # 1/2 has no lines and 2/2 no revenue. On 1/1, 60 of 267.5 was not redeemed, on 2/1, 20 of 100.
    (row,) = rows(coupons.unallocated_spend(spark, inputs))
    assert row[:3] == (2019, D("15.00"), 70)
    assert row[3:] == pytest.approx((50.5 * 60 / 267.5 + 80.25 * 0.2, 101 * 60 / 267.5 + 200 * 0.2))


def test_coupon_scorecard_counts(spark, inputs):
    got = {r.Coupon_Code: (r.eligible_lines, r.used_lines, r.redemption_rate) for r in coupons.coupon_scorecard(spark, inputs).collect()}
    assert got == {
        "TEE10": (3, 2, D("0.67")), "MUG10": (2, 1, D("0.50")), "TEE20": (1, 1, D("1.00")),
        "MUG20": (2, 1, D("0.50")), "PAD20": (1, 0, D("0.00")),
    }
