"""Laws the reports must satisfy on real-sized data, and the shape of their physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campaign_metrics.plans import audience, coupons, revenue
from campaign_metrics.plans.inputs import load_clean_inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_allocation_balances_on_every_day(spark, small_inputs):
    check = coupons.allocation_conservation_check(spark, small_inputs)
    assert check.where(~F.col("balanced")).count() == 0


def test_delivery_shares_add_up(spark, small_inputs):
    check = coupons.delivery_share_check(spark, small_inputs).where("consistent and charge_min is not null")
    off = check.where(F.abs(F.col("share_sum") - F.col("charge_min").cast("double")) > 1e-6)
    assert off.count() == 0


def test_redemption_rates_are_fractions(spark, small_inputs):
    rates = [r.redemption_rate for r in coupons.redemption_rate(spark, small_inputs).collect()]
    assert rates and all(0 <= r <= 1 for r in rates)
    assert rates == sorted(rates, reverse=True)


def test_never_redeemed_is_part_of_the_audience(spark, small_inputs):
    strict = audience.never_redeemed(spark, small_inputs)
    assert strict.join(audience.remarketing_audience(spark, small_inputs), "CustomerID", "left_anti").count() == 0


def test_code_and_discount_totals_agree(spark, small_inputs):
    def totals(df):
        return df.agg(F.sum("coupon_used_count"), F.sum("total_revenue_after_discount")).first()

    assert totals(coupons.coupon_profit_rollup(spark, small_inputs)) == totals(coupons.discount_profit_rollup(spark, small_inputs))


def test_results_do_not_depend_on_partitioning(spark, small_inputs):
    from campaign_metrics.operators.profit import profit_days

    t = load_clean_inputs(spark, small_inputs)
    base = sorted(profit_days(t.sales, t.coupons, t.tax, t.spend).collect())
    shuffled = sorted(profit_days(t.sales.repartition(13), t.coupons, t.tax, t.spend).collect())
    assert base == shuffled


def test_profit_reads_the_order_lines_once(spark, small_inputs):
    for report in (coupons.coupon_profit, coupons.discount_profit, coupons.coupon_profit_rollup, coupons.delivery_share_check):
        assert _plan(report(spark, small_inputs)).count("order_lines.parquet") == 1


def test_plans_stay_in_the_jvm_and_never_cross_join(spark, small_inputs):
    for df in (
        coupons.coupon_profit(spark, small_inputs),
        revenue.location_roas(spark, small_inputs),
        revenue.segment_revenue(spark, small_inputs),
        audience.remarketing_audience(spark, small_inputs),
    ):
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, small_inputs):
    plan = _plan(coupons.redemption_rate(spark, small_inputs))
    assert "ReadSchema: struct<Transaction_Date:string,Product_Category:string,Coupon_Status:string>" in plan
    assert "PushedFilters: [IsNotNull(Product_Category)" in plan


def test_category_reports_do_not_multiply_lines(spark, small_inputs):
    # Pricing a line against every offer of its category is done with one row per line.
    plan = revenue.segment_revenue(spark, small_inputs)._jdf.queryExecution().optimizedPlan().toString()
    assert "count(1) AS offer_count" in plan and "sum(Discount_pct" in plan


def test_order_dates_are_parsed_once_per_scan(spark, small_inputs):
    # Joins on the derived month or year must not put a second date parse in a filter at the scan.
    for df in (
        revenue.monthly_roas(spark, small_inputs),
        revenue.location_roas(spark, small_inputs),
        revenue.cost_per_order(spark, small_inputs),
        revenue.monthly_efficiency(spark, small_inputs),
        coupons.coupon_profit(spark, small_inputs),
    ):
        plan = _plan(df)
        scans = plan.count("order_lines.parquet")
        assert scans > 0
        assert plan.count("gettimestamp(Transaction_Date") == scans


def test_dated_lines_are_selected_by_their_date_text(spark, small_inputs):
    plan = _plan(revenue.monthly_orders(spark, small_inputs))
    assert "PushedFilters: [IsNotNull(Transaction_Date)]" in plan


@pytest.mark.parametrize("job", ["coupon_profit", "discount_profit", "coupon_profit_rollup"])
def test_profit_reads_and_moves_order_lines_once(spark, small_inputs, job):
    plan = _plan(getattr(coupons, job)(spark, small_inputs))
    assert plan.count("order_lines.parquet") == 1
    assert plan.count("Exchange hashpartitioning(Transaction_ID") == 1


@pytest.mark.parametrize("job", ["taxed_lines", "line_costs"])
def test_line_lists_move_order_lines_once(spark, small_inputs, job):
    plan = _plan(getattr(coupons, job)(spark, small_inputs))
    assert plan.count("Exchange hashpartitioning(Transaction_ID") == 1
    # Any further read of the lines is for those without an order id.
    assert plan.count("order_lines.parquet") - plan.count("IsNull(Transaction_ID)") == 1
