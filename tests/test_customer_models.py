"""Redemption scores, cohorts, offers and spend effects on small data made up for the tests."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaign_metrics.operators.redemption import redemption_scores
from campaign_metrics.operators.spend_effect import spend_effects
from campaign_metrics.plans import audience, coupons
from campaign_metrics.plans.inputs import load_clean_inputs
from tests.fixtures import write_inputs

D = Decimal


def line(customer, order, date, category="Shirts", status="Not Used", price="10.00", quantity=1):
    return customer, order, date, category, quantity, D(price), D("5.00"), status


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def habits():
    """Lines of 60 customers over five months; even ones redeem nine times in ten, odd ones seldom."""
    chance, lines = random.Random(3), []
    for month in range(1, 6):
        for customer in range(60):
            for _ in range(chance.randint(3, 8)):
                used = chance.random() < (0.9 if customer % 2 == 0 else 0.1)
                lines.append(line(customer, len(lines), f"{month}/{chance.randint(1, 28)}/2020", status="Used" if used else "Clicked"))
    # One always redeems, one never does.
    lines += [line(60, 9000 + i, "2/2/2020", status="Used") for i in range(20)]
    lines += [line(61, 9100 + i, "2/2/2020") for i in range(25)]
    return lines


SHOPPERS = [(c, "F" if c % 3 else None, "North", c % 40) for c in range(70)]
OFFERS = [(m, "Shirts", f"TEE{i}0", 10 * i) for i, m in enumerate(["Jan", "Feb", "Mar", "Apr", "May", "Jun"], 1)]


def test_scores_beat_the_overall_share_and_keep_the_order_of_habits(spark, scratch, habits):
    folder = write_inputs(scratch, order_lines=habits, shoppers=SHOPPERS, coupon_offers=OFFERS)
    scores = dict(rows(audience.redemption_scores(spark, folder)))
    assert set(scores) == set(range(70)) and all(0 < s < 1 for s in scores.values())
    earlier = [x for x in habits if not x[2].startswith("5/")]
    share = sum(x[7] == "Used" for x in earlier) / len(earlier)

    def loss(chance):
        last = [x for x in habits if x[2].startswith("5/")]
        return -sum(math.log(chance(x[0]) if x[7] == "Used" else 1 - chance(x[0])) for x in last) / len(last)

    assert loss(scores.get) < 0.7 * loss(lambda customer: share)
    assert scores[60] > share > scores[61]


def test_lines_of_the_score_month_change_no_score(spark, scratch, habits):
    changed = [(*x[:7], "Used") if x[2].startswith("5/") else x for x in habits]
    first, second = (
        dict(rows(audience.redemption_scores(spark, write_inputs(f"{scratch}/{i}", order_lines=x, shoppers=SHOPPERS, coupon_offers=OFFERS))))
        for i, x in enumerate([habits, changed])
    )
    assert first == pytest.approx(second, rel=1e-6)


def test_scores_read_the_lines_twice(spark, scratch, habits):
    read = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda status: read.add(1) or status).asNondeterministic()
    t = load_clean_inputs(spark, write_inputs(scratch, order_lines=habits, shoppers=SHOPPERS, coupon_offers=OFFERS))
    sales = t.sales.withColumn("Coupon_Status", counted("Coupon_Status"))
    assert len(redemption_scores(sales, t.coupons, t.customers).collect()) == 70
    assert len(habits) <= read.value <= 2 * len(habits)


@pytest.mark.parametrize("lines", [[], [line(1, 1, "1/2/2020", status="Used")], [line(1, 1, None)]])
def test_scores_without_a_past(spark, scratch, lines):
    folder = write_inputs(scratch, order_lines=lines, shoppers=SHOPPERS[:3], coupon_offers=OFFERS)
    assert [r.redeem_probability for r in audience.redemption_scores(spark, folder).collect()] == [0.5] * 3


def test_cohorts(spark, scratch):
    lines = [
        line(1, 1, "1/5/2020", status="Used"),
        line(1, 1, "1/5/2020", category="Mugs"),
        line(1, 2, "3/9/2020"),
        line(2, 3, "1/7/2020", category="Mugs", status="Used"),  # no offer for it, so full price
        line(3, 4, "01/31/2020", status="used"),
        line(3, 5, "2/1/2020", status="Used"),
        line(4, 6, "2/3/2021", status="Used"),
        line(99, 7, "1/5/2020"),  # unknown customer
        line(5, 8, None),
    ]
    folder = write_inputs(scratch, order_lines=lines * 2, shoppers=SHOPPERS[:10], coupon_offers=OFFERS)
    january = datetime.date(2020, 1, 1)
    assert rows(audience.coupon_cohort_retention(spark, folder)) == sorted(
        [
            (january, True, 0, 1, 1, 1.0),
            (january, True, 2, 1, 1, 1.0),
            (january, False, 0, 2, 2, 1.0),
            (january, False, 1, 2, 1, 0.5),
            (datetime.date(2021, 2, 1), True, 0, 1, 1, 1.0),
        ],
        key=str,
    )


def test_offers_and_their_ties(spark, scratch):
    offers = [("Dec", "Shirts", "TEE10", 10), ("Jan", "Shirts", "TEE20", 20), ("Jan", "Mugs", "MUG20", 20), ("Jan", "Pads", "PAD30", 30)]
    skipped = [line(c, c, "12/1/2020") for c in (1, 2, 3, 4)]
    lines = [
        *skipped,
        line(1, None, None, "Mugs"),  # as many as shirts, and first by name
        line(2, 5, "3/3/2020", "Pads"),  # as many as shirts, with a higher discount
        *[line(3, 6, "3/3/2020", "Toys")] * 5,  # no offer in January
        line(5, 7, "12/2/2020", status="Used"),  # redeemed, so not on the list
    ]
    folder = write_inputs(scratch, order_lines=lines, shoppers=SHOPPERS[:10], coupon_offers=offers)
    assert rows(audience.remarketing_offers(spark, folder)) == [
        (1, "Jan", "Mugs", "MUG20", 20, 1),
        (2, "Jan", "Pads", "PAD30", 30, 1),
        (3, "Jan", "Shirts", "TEE20", 20, 1),
        (4, "Jan", "Shirts", "TEE20", 20, 1),
    ]
    assert audience.audience_size(spark, folder).first()[0] == 4
    none = write_inputs(f"{scratch}/2", order_lines=skipped, shoppers=SHOPPERS[:10], coupon_offers=offers[:1])
    assert rows(audience.remarketing_offers(spark, none)) == [(c, "Jan", None, None, None, 0) for c in (1, 2, 3, 4)]


def test_category_pairs(spark, scratch):
    chance = random.Random(1)
    lines = [line(1, chance.choice([None, *range(30)]), None, chance.choice([None, *"abcdef"])) for _ in range(150)]
    lines += [line(1, 77, None, "a")] * 500
    orders = defaultdict(set)
    for x in lines:
        if x[1] is not None and x[3] is not None:
            orders[x[1]].add(x[3])
    count = lambda *wanted: sum(set(wanted) <= basket for basket in orders.values())
    want = [
        (a, b, count(a), count(b), count(a, b), pytest.approx(count(a, b) * len(orders) / count(a) / count(b)))
        for a in "abcdef" for b in "abcdef" if a < b and count(a, b)
    ]
    assert rows(coupons.category_pairs(spark, write_inputs(scratch, order_lines=lines))) == want


def observed(spark, days):
    return {r.channel: r for r in spend_effects(spark.createDataFrame(days, "day date, revenue double, online double, offline double")).collect()}


def test_spend_effects_equal_a_direct_fit(spark):
    random_numbers = np.random.default_rng(4)
    days = [datetime.date(2020, 1, 1) + datetime.timedelta(i) for i in range(100)]
    months = np.array([[d.month == m for m in range(1, 5)] for d in days], float)
    spend = random_numbers.uniform(0, 500, (100, 2))
    revenue = spend @ [3.0, -0.5] + months @ [100, 900, 20, 5] + random_numbers.normal(0, 50, 100)
    full = np.hstack([spend, months])
    fit = np.linalg.solve(full.T @ full, full.T @ revenue)
    spread = np.sum((revenue - full @ fit) ** 2) / (100 - 6) * np.linalg.inv(full.T @ full)
    got = observed(spark, [(d, float(r), *map(float, s)) for d, r, s in zip(days, revenue, spend)])
    for i, channel in enumerate(["online", "offline"]):
        assert got[channel].effect == pytest.approx(fit[i]) and got[channel].day_count == 100
        assert got[channel].std_error == pytest.approx(math.sqrt(spread[i, i]))


@pytest.mark.parametrize(
    "days, online, offline, freedom",
    [
        ([], None, None, False),
        ([(1, 10.0, 5.0, 1.0)], None, None, False),
        ([(1, 10.0, 5.0, 0.1), (2, 30.0, 15.0, 0.1), (3, 50.0, 25.0, 0.1), (4, 70.0, 35.0, 0.1)], 2.0, None, True),
        ([(1, 10.0, 1.1, 2.2), (2, 30.0, 2.3, 4.6), (3, 50.0, 3.7, 7.4), (4, 70.0, 4.9, 9.8)], None, None, True),
        ([(1, 1.0, 1.0, 0.0), (2, 2.0, 0.0, 1.0), (3, 0.0, 0.0, 0.0)], 1.0, 2.0, False),
    ],
)
def test_effects_that_the_days_do_not_determine(spark, days, online, offline, freedom):
    got = observed(spark, [(datetime.date(2020, 1, d), *rest) for d, *rest in days])
    for channel, want in (("online", online), ("offline", offline)):
        assert got[channel].effect == (want if want is None else pytest.approx(want))
        assert (got[channel].std_error is not None) == (want is not None and freedom)
