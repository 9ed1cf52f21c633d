"""Lifetimes, open orders, customer counts and revenue levels against worked examples and a count for each day."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from starloom.plans import change_points, customer_counts, timelines
from starloom.sources.warehouse import Warehouse

END = dt.date(2014, 12, 31)
ORDERS = "order_number string, order_date date, ship_date date, total_amount long"


def _day(n):
    return dt.date(2014, 1, 1) + dt.timedelta(days=n)


def test_textbook_survival_curve(spark):
    # Lifetimes 0, 10, 10 and 30 of lost customers; two are active, for 20 and 364 days so far.
    rows = [(1, _day(5)), (2, _day(0)), (2, _day(10)), (3, _day(1)), (3, _day(11)), (3, _day(7)), (4, _day(2)), (4, _day(32)),
            (5, END - dt.timedelta(days=20)), (6, _day(0)), (6, END - dt.timedelta(days=180)),
            (7, END + dt.timedelta(days=1)), (None, _day(3)), (8, None)]
    found = timelines.customer_lifetime_curve(spark.createDataFrame(rows * 2, "sls_cust_id long, sls_order_dt date"))
    rows = sorted(map(tuple, found.collect()))
    assert [r[:3] for r in rows] == [(0, 6, 1), (10, 5, 2), (30, 2, 1)]
    assert [r[3] for r in rows] == pytest.approx([5 / 6, 5 / 6 * 3 / 5, 5 / 6 * 3 / 5 * 1 / 2])


def test_open_orders_equal_a_count_for_each_day(spark):
    rng = random.Random(10)
    orders = [(f"SO{i}", _day(rng.choice([*range(30), 60])), rng.choice([None, *map(_day, range(-2, 70, 3))]),
               rng.choice([None, 5, 100])) for i in range(80)]
    found = sorted(map(tuple, timelines.open_orders_by_day(spark.createDataFrame(
        [*orders, (None, _day(-9), None, 1), ("x", None, _day(90), 1)], ORDERS)).collect()))
    orders = [o for o in orders if o[2] is None or o[2] >= o[1]]
    last = max(d for o in orders for d in o[1:3] if d)
    day, expected = min(o[1] for o in orders), []
    while day <= last:
        still = [o for o in orders if o[1] <= day and (o[2] is None or o[2] > day)]
        expected.append((day, sum(o[1] == day for o in orders), sum(o[2] == day for o in orders), len(still),
                         sum(o[3] or 0 for o in still)))
        day += dt.timedelta(days=1)
    assert found == expected


def test_no_orders(spark):
    assert timelines.open_orders_by_day(spark.createDataFrame([], ORDERS)).count() == 0
    assert timelines.customer_lifetime_curve(spark.createDataFrame([], "sls_cust_id long, sls_order_dt date")).count() == 0


def test_distinct_customers_of_any_span(spark, tmp_path):
    rng = random.Random(11)
    sales = [(rng.randrange(5_000), _day(rng.randrange(700))) for _ in range(20_000)]
    wh = Warehouse(spark, str(tmp_path))
    customer_counts.store_daily_summaries(wh, spark.createDataFrame(
        [*sales, *sales[:50], (None, _day(0)), (1, None)], "sls_cust_id long, sls_order_dt date"))
    spans = [(_day(0), _day(800)), (_day(3), _day(3)), (_day(100), _day(400)), (_day(-90), _day(-1)), (_day(100), _day(400))]
    asked = customer_counts.distinct_customers(wh, spans).collect()
    years = customer_counts.distinct_customers(wh).collect()
    assert len(asked) == 4 and len(years) == len({(d.year, d.month) for _, d in sales})
    assert min((r.first_day, r.last_day) for r in years) == (dt.date(2013, 2, 1), dt.date(2014, 1, 31))
    for r in asked + years:
        exact = len({c for c, day in sales if r.first_day <= day <= r.last_day})
        assert abs(r.approx_customers - exact) <= 0.05 * exact


def _cheapest(values):
    """Tries every way to cut a short series."""
    n, mean = len(values), sum(values) / len(values)
    penalty = 2 * math.log(n) * sum((v - mean) ** 2 for v in values) / n
    best = None
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        pieces = list(zip((0, *cuts), (*cuts, n), strict=True))
        cost = sum(sum((v - sum(values[a:b]) / (b - a)) ** 2 for v in values[a:b]) + penalty for a, b in pieces)
        if best is None or cost < best[0] - 1e-7:
            best = cost, pieces
    return best[1]


def test_change_points_equal_trying_all_cuts(spark):
    rng = random.Random(12)
    series = {str(i): [rng.choice([0, 100]) + rng.randrange(1 + 20 * (i % 3)) for _ in range(rng.randint(1, 9))] for i in range(25)}
    series |= {None: [5, 5, 5, 900, 900, 901], "one": [7], "flat": [3] * 8, "tie": [0, 1, 0, 1, 0]}
    daily = [(c, _day(3 * i), v) for c, own in series.items() for i, v in enumerate(own)]
    rng.shuffle(daily)
    found = change_points.revenue_change_points(spark.createDataFrame(daily, "category string, day date, revenue long"))
    expected = [(c, _day(3 * a), _day(3 * (b - 1)), b - a, pytest.approx(sum(own[a:b]) / (b - a)))
                for c, own in series.items() for a, b in _cheapest(own)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert sum(r[0] is None for r in expected) == 2
