"""Cost, premium, backfill and ranking reports on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from candlewick.operators.exchange import exchange_premium, open_ranges
from candlewick.operators.portfolio import cost_report
from candlewick.operators.ranking import with_rank

DAY = dt.date(2024, 1, 1)


def _day(n):
    return DAY + dt.timedelta(n)


def test_premium_against_the_median_rate(spark):
    usdt = spark.createDataFrame([("A", DAY, 10.0), ("B", DAY, 1.0), ("C", DAY, 2.0), ("D", DAY, 0.0), ("E", DAY, 5.0)],
                                 "symbol string, date date, close double")
    krw = spark.createDataFrame([("A", DAY, 13000.0), ("B", DAY, 1000.0), ("C", DAY, 2400.0), ("D", DAY, 7.0)],
                                "symbol string, date date, close double")
    got = {r.symbol: (r.implied_rate, r.premium_factor) for r in exchange_premium(usdt, krw).collect()}
    assert got == {"A": (1200.0, pytest.approx(13 / 12)), "B": (1200.0, pytest.approx(10 / 12)), "C": (1200.0, 1.0)}


def test_open_ranges_equal_a_day_by_day_search(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        start = rng.randrange(40)
        rows.append(("x", rng.choice(["P", "Q", None]), _day(start), _day(start + rng.randrange(-2, 6)),
                     dt.datetime(2024, 3, 1, 0, i), rng.choice([200, 429, 500, None])))
    table = spark.createDataFrame(rows, "exchange string, pair string, from_date date, to_date date, requested_at timestamp, status int")
    want = set()
    for pair in ("P", "Q", None):
        mine = [r for r in rows if r[1] == pair]
        is_open = [any(r[2] <= _day(d) <= r[3] for r in mine)
                   and not any(r[5] == 200 and r[2] <= _day(d) <= r[3] for r in mine) for d in range(60)]
        for d in range(60):
            if is_open[d] and (d == 0 or not is_open[d - 1]):
                end = is_open.index(False, d) - 1
                hits = [r for r in mine if r[2] <= r[3] and r[2] <= _day(end) and r[3] >= _day(d)]
                want.add((pair, _day(d), _day(end), end - d + 1, len(hits), max(r[4] for r in hits)))
    got = open_ranges(table).select("pair", "start_date", "end_date", "days", "attempts", "last_requested_at").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_costs_of_two_steps(spark):
    rows = spark.createDataFrame([("s", "u", _day(0), 2.0, 0.02, 0.08, 10800.0), ("s", "u", _day(1), 1.0, 0.01, -0.01, 10692.0)],
                                 "strategy_id string, universe_id string, date date, turnover double, cost double, net_return double, equity double")
    got = cost_report(rows).first()
    assert (got.n_steps, got.total_turnover) == (2, 3.0)
    assert got.fees_paid == pytest.approx(200 + 108)
    assert got.gross_return == pytest.approx(0.1)
    assert got.fee_drag == pytest.approx(1.1 - 1.08 * 0.99)


def test_rank_over_several_tasks(spark):
    rows = spark.range(5000).select(F.col("id"), (F.col("id") % 3).alias("g"), F.hash("id").alias("v"))
    got = with_rank(rows, [F.col("v").desc(), F.col("id")], group="g").toPandas()
    want = got.sort_values(["g", "v", "id"], ascending=[True, False, True])
    assert (want["rank"] == want.groupby("g").cumcount() + 1).all() and len(got) == 5000
