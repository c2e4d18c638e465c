"""Malformed inputs and zero divisors fail the job; nulls pass through."""

from __future__ import annotations

from decimal import Decimal

import pytest

from campaign_metrics.plans import audits, cleaning, revenue
from tests.fixtures import SALES, SHOPPERS, SPEND, write_inputs


def _with_first_date(text):
    first = list(SALES[0])
    first[2] = text
    return [tuple(first)] + SALES[1:]


def test_zero_padded_date_is_the_same_day(spark, scratch):
    folder = write_inputs(scratch, order_lines=_with_first_date("01/02/2019"))
    row = cleaning.clean_order_lines(spark, folder).where("Transaction_ID = 100").first()
    assert row.Transaction_Date_fmt.isoformat() == "2019-01-02" and row.Month == "Jan" and row.Month_Num == 1


@pytest.mark.parametrize("text", ["2/30/2019", "1/5/19", " 1/5/2019", "2019-01-05"])
def test_malformed_date_fails_cleaning(spark, scratch, text):
    folder = write_inputs(scratch, order_lines=_with_first_date(text))
    with pytest.raises(Exception, match="malformed order date"):
        cleaning.clean_order_lines(spark, folder)
    listed = audits.validate_raw_inputs(spark, folder).collect()
    assert [(r.table_name, r.raw_value, r.row_count) for r in listed] == [("order_lines", text, 1)]


def test_null_date_stays_null(spark, scratch):
    folder = write_inputs(scratch, order_lines=_with_first_date(None))
    row = cleaning.clean_order_lines(spark, folder).where("Transaction_Date is null").first()
    assert row.Transaction_Date_fmt is None and row.Month is None and row.Month_Num is None


def test_fractional_tax_rate_fails(spark, scratch):
    folder = write_inputs(scratch, gst_rates=[("Shirts", "12.5%"), ("Mugs", "10%")])
    with pytest.raises(Exception, match="malformed tax rate"):
        cleaning.clean_gst_rates(spark, folder).collect()


def test_null_tenure_is_loyal(spark, scratch):
    folder = write_inputs(scratch, shoppers=SHOPPERS + [(6, "F", "North", None)])
    row = cleaning.segment_shoppers(spark, folder).where("CustomerID = 6").first()
    assert row.tenure_segment == "Loyal"


def test_zero_monthly_spend_fails_roas(spark, scratch):
    zero_jan = [(d, 0 if d.startswith("1/") else off, on) for d, off, on in SPEND]
    folder = write_inputs(scratch, ad_spend_daily=zero_jan)
    with pytest.raises(Exception, match="zero offline spend"):
        revenue.monthly_roas(spark, folder).collect()


def test_repeated_spend_day_counts_lines_twice(spark, scratch):
    from campaign_metrics.plans import coupons

    folder = write_inputs(scratch, ad_spend_daily=SPEND + [("1/1/2019", 101, Decimal("50.50"))])
    got = {r.Coupon_Code: r.coupon_used_count for r in coupons.coupon_profit_rollup(spark, folder).collect()}
    # TEE10 has one redeemed line on 1/1 (now two spend rows) and one on 1/15 (no spend row).
    assert got["TEE10"] == 3


def test_empty_sales_give_empty_reports(spark, scratch):
    from campaign_metrics.plans import audience, coupons

    folder = write_inputs(scratch, order_lines=[])
    for job in (revenue.monthly_roas, revenue.location_roas, revenue.segment_revenue, revenue.cost_per_order,
                coupons.redemption_rate, coupons.coupon_profit, coupons.discount_profit, audience.remarketing_audience):
        assert job(spark, folder).count() == 0
    assert audience.audience_size(spark, folder).first().customer_count == 0


def test_orders_of_a_second_january_merge_by_month(spark, scratch):
    extra = [(1, 200, "1/3/2020", "Shirts", 1, Decimal("10.00"), Decimal("6.00"), "Used")]
    spend = SPEND + [("1/3/2020", 10, Decimal("1.00"))]
    folder = write_inputs(scratch, order_lines=SALES + extra, ad_spend_daily=spend)
    assert [r.Month for r in revenue.monthly_roas(spark, folder).collect()] == ["Jan", "Feb"]
    assert [(r.Year, r.Month) for r in revenue.monthly_efficiency(spark, folder).collect()] == [
        (2019, "Jan"),
        (2019, "Feb"),
        (2020, "Jan"),
    ]


def test_audits_tell_malformed_values_from_missing_ones(spark, scratch):
    rates = [("Shirts", "18%\n"), ("Mugs", "18%%"), ("Pads", "7"), ("Toys", "99999999999%"), ("Caps", "%")]
    folder = write_inputs(scratch, order_lines=_with_first_date("1/32/2019"), gst_rates=rates)
    listed = {r.raw_value for r in audits.validate_raw_inputs(spark, folder).collect()}
    assert listed == {"1/32/2019", "18%\n", "99999999999%", "%"}
    dropped = {r.reason: r.line_count for r in audits.audit_dropped_lines(spark, folder).collect()}
    # One line has no offer for its category and one a malformed date, which belongs to no month.
    assert dropped["no_date"] == 0 and dropped["no_coupon_offer"] == 2 and dropped["no_spend_day"] == 2
