"""Series, ledgers and recommendations against values worked out directly, on small inputs made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from candlewick.operators import features as fx
from candlewick.operators import indicators as ix
from candlewick.operators import metrics as mx
from candlewick.operators import portfolio as px
from candlewick.operators import scoring as sc
from candlewick.plans import queries as q
from candlewick.schemas import WIDE_FEATURES
from tests.helpers import duck

CLOSES = [(100 + 7 * math.sin(i) + i, 50 - 3 * math.cos(i)) for i in range(40)]


def day(i: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=i)


@pytest.fixture(scope="module")
def split(spark):
    """Closes of one universe on 40 days, the last 30 % of them for the test."""
    rows = spark.createDataFrame([("U", day(i), i, "AAA", "BBB", a, b) for i, (a, b) in enumerate(CLOSES)],
                                 "universe_id string, date date, fidx long, sym0 string, sym1 string, a0_close double, a1_close double")
    return fx.with_split(rows, 0.7)


def test_macd_and_its_signal(spark):
    closes = pd.Series([a for a, _ in CLOSES])
    bars = spark.createDataFrame([("A", day(i), c) for i, c in enumerate(closes)], "symbol string, date date, close double")
    line = closes.ewm(span=12).mean() - closes.ewm(span=26).mean()
    got = ix.add_macd(bars).orderBy("date").toPandas()
    assert np.allclose(got["macd"], line / closes, rtol=1e-9, atol=1e-12)
    assert np.allclose(got["macd_signal"], line.ewm(span=9).mean() / closes, rtol=1e-9, atol=1e-12)


def test_the_first_share_of_days_is_for_training(split):
    rows = split.orderBy("date").collect()
    assert [(r.split, r.k) for r in rows] == [("train", i) for i in range(28)] + [("test", i) for i in range(12)]


def test_forward_returns_of_both_legs_and_cash(split):
    got = {(r.date, r.symbol): (r.next_date, r.fwd_return) for r in px.forward_returns(split).collect()}
    assert len(got) == 39 * 3
    for i, (now, later) in enumerate(zip(CLOSES, CLOSES[1:])):
        for name, a, b in (("AAA", now[0], later[0]), ("BBB", now[1], later[1]), ("CASH", 1, 1)):
            assert got[day(i), name] == (day(i + 1), pytest.approx(b / a - 1, abs=1e-12))


def test_equity_next_to_buy_and_hold(spark, split):
    held = {r.date: r.value for r in px.buy_and_hold(split, lookback=5, initial=1000.0).collect()}
    assert held == {day(i): pytest.approx(1000 * CLOSES[i][0] / CLOSES[33][0]) for i in range(33, 40)}
    ledger = spark.createDataFrame([("S", "U", day(i), day(i + 1), 1000.0 + i) for i in range(34, 39)],
                                   "strategy_id string, universe_id string, date date, next_date date, equity double")
    curve = px.equity_curve(ledger, 1000.0)
    assert {r.date: r.value for r in curve.collect()} == {day(34): 1000.0} | {day(i + 1): 1000.0 + i for i in range(34, 39)}
    both = px.with_benchmark(curve, px.buy_and_hold(split, lookback=5, initial=1000.0)).collect()
    assert {r.date: r.bench_value for r in both} == {day(i): held[day(i)] for i in range(34, 40)}


def test_lookback_vectors_hold_the_days_before_and_the_weights(spark):
    rows = [("U", day(i), "test", i, *(float(100 * i + j) for j in range(len(WIDE_FEATURES)))) for i in range(6)]
    split = spark.createDataFrame(rows, "universe_id string, date date, split string, k int, " + ", ".join(f"{c} double" for c in WIDE_FEATURES))
    ledger = spark.createDataFrame([("S", "U", day(4), 0.5, 0.25, 0.25)],
                                   "strategy_id string, universe_id string, date date, p0 double, p1 double, pc double")
    (row,) = sc.lookback_vectors(split, ledger, lookback=3).collect()
    assert row.obs == [100.0 * i + j for i in (1, 2, 3) for j in range(len(WIDE_FEATURES))] + [0.5, 0.25, 0.25]


def test_metric_texts(spark):
    rows = spark.createDataFrame([("S", "cumulative_return", 0.1234, 0.2, -0.0766), ("S", "sharpe_ratio", 1.5, 1.25, 0.25),
                                  ("S", "max_drawdown", -0.1, -0.1, 0.0)], "strategy_id string, metric string, strategy double, benchmark double, difference double")
    got = {r.metric: (r.strategy_text, r.benchmark_text, r.difference_text) for r in mx.format_metric_table(rows).collect()}
    assert got["sharpe_ratio"] == ("1.5000", "1.2500", "+0.2500")
    assert got["max_drawdown"] == ("-10.00%", "-10.00%", "+0.00%")
    assert got["cumulative_return"] == ("12.34%", "20.00%", "-7.66%")


@pytest.mark.parametrize("second", ["BBB", "aaa", "cash"])
def test_recommendations_as_rows_json_and_message(spark, second):
    scored = spark.createDataFrame([("acc", "U", day(0), [math.log(5), math.log(3), math.log(2)], 0.2, 0.3, 0.5)],
                                   "account_id string, universe_id string, date date, action array<double>, w0 double, w1 double, cash double")
    legs = spark.createDataFrame([("U", "AAA", second)], "universe_id string, sym0 string, sym1 string")
    recs = sc.recommendations(scored, legs)
    got = {r.symbol: (r.weight, r.current, r.weight_change) for r in recs.collect()}
    assert got == {"AAA": pytest.approx((0.5, 0.2, 0.3)), second: pytest.approx((0.3, 0.3, 0.0)), "CASH": pytest.approx((0.2, 0.5, -0.3))}
    pairs = json.loads(sc.recommendation_json(recs).first().json, object_pairs_hook=list)
    assert pairs == [("date", "2024-01-01"), ("aaa", 0.5), (second.lower(), 0.3), ("cash", 0.2)]
    assert sc.recommendation_messages(recs).first().message == f"Recommended allocation for 2024-01-01: AAA 50.00%, {second} 30.00%, CASH 20.00%"


def test_all_stored_and_received_bars_are_in_the_union(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = q.union_bars(spark, folder).toPandas()
    stored = duck("SELECT seq, symbol, close FROM price_bars", folder)
    kept = rows[rows["source"] == "stored"]
    assert sorted(kept["rank"]) == sorted(stored["seq"]) and kept["close"].sum() == pytest.approx(stored["close"].sum())
    candles = duck("""SELECT sum(json_array_length(body)) AS n FROM exchange_pages JOIN symbol_map USING (exchange, pair)
                      WHERE exchange = 'binance' AND status = 200""", folder)["n"][0]
    assert (rows["source"] == "incoming").sum() == candles
