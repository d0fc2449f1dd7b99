"""Small hand-worked cases for each formula, with made-up inputs built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candlewick.functions.ewm import ewm_mean
from candlewick.operators import features as fx
from candlewick.operators import indicators as ix
from candlewick.operators import metrics as mx
from candlewick.operators import portfolio as px
from candlewick.operators import scoring as sc
from candlewick.schemas import WIDE_FEATURES

D0 = dt.date(2023, 1, 1)


def day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def bars_df(spark, closes, symbol="A", volumes=None):
    volumes = volumes or [10.0] * len(closes)
    rows = [(symbol, day(i), float(c), float(c), float(c), float(c), float(v))
            for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, "symbol string, date date, open double, high double, "
                                       "low double, close double, volume double")


def test_ewm_span9(spark):
    df = bars_df(spark, [1, 2, 3])
    out = ewm_mean(df, "close", "e", ["symbol"], "date", span=9).orderBy("date").collect()
    assert [round(r["e"], 6) for r in out] == [1.0, 1.555556, 2.147541]


def test_ewm_matches_recurrence_across_blocks(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    xs = list(rng.normal(100, 5, 2500))
    df = bars_df(spark, xs)
    got = [r["e"] for r in ewm_mean(df, "close", "e", ["symbol"], "date", alpha=0.2)
           .orderBy("date").collect()]
    s = w = 0.0
    for x, g in zip(xs, got):
        s, w = 0.8 * s + x, 0.8 * w + 1
        assert g == pytest.approx(s / w, rel=1e-12)


def test_indicators_on_rising_closes(spark):
    df = ix.indicator_columns(bars_df(spark, range(1, 61)))
    row = df.where(F.col("close") == 21).first()
    assert row["daily_return"] == pytest.approx(0.05)
    assert row["ma5_ratio"] == pytest.approx(-0.095238, abs=1e-6)
    assert row["ma20_ratio"] == pytest.approx(-0.452381, abs=1e-6)
    assert row["rsi"] == 1.0
    assert row["bb_position"] == pytest.approx(0.901448, abs=1e-6)
    assert row["momentum"] == pytest.approx(0.909091, abs=1e-6)
    kept = ix.indicators(bars_df(spark, range(1, 61))).orderBy("date").collect()
    assert len(kept) == 40 and kept[0]["close"] == 21


def test_volume_change_after_zero(spark):
    closes = list(range(1, 25))
    vols = [5.0] * 20 + [5.0, 0.0, 0.0, 7.0]
    df = ix.indicator_columns(bars_df(spark, closes, volumes=vols)).orderBy("date").collect()
    assert [r["volume_change"] for r in df[21:]] == [-1.0, None, math.inf]
    kept = {r["date"] for r in ix.indicators(bars_df(spark, closes, volumes=vols)).collect()}
    assert day(22) not in kept and day(23) in kept


def test_constant_close_has_no_rsi(spark):
    assert ix.indicators(bars_df(spark, [5.0] * 40)).count() == 0
    warm = ix.warmup_rows(bars_df(spark, [5.0] * 40)).count()
    assert warm == 40


def _wide(spark, cols):
    n = len(next(iter(cols.values())))
    rows = []
    for i in range(n):
        rows.append(("U", day(i), "A", "B", *[float(cols.get(c, [0.0] * n)[i]) for c in WIDE_FEATURES]))
    schema = "universe_id string, date date, sym0 string, sym1 string, " + ", ".join(
        f"{c} double" for c in WIDE_FEATURES)
    return spark.createDataFrame(rows, schema)


def test_zscore_leaves_constant_features(spark):
    df = _wide(spark, {"a0_daily_return": [1, 2, 3], "a0_ma5_ratio": [5, 5, 5]})
    out = fx.zscore(df).orderBy("date").collect()
    assert [r["a0_daily_return"] for r in out] == [-1.0, 0.0, 1.0]
    assert [r["a0_ma5_ratio"] for r in out] == [5.0, 5.0, 5.0]


def test_two_assets_lose_39_rows(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    a = 100 * np.cumprod(1 + rng.normal(0, 0.02, 60))
    b = 50 * np.cumprod(1 + rng.normal(0, 0.03, 60))
    bars = bars_df(spark, a, "A", list(rng.uniform(1, 9, 60))).unionByName(
        bars_df(spark, b, "B", list(rng.uniform(1, 9, 60))))
    unis = spark.createDataFrame([("A-B", "A", 0), ("A-B", "B", 1)],
                                 "universe_id string, symbol string, position int")
    assert ix.indicators(bars).groupBy("symbol").count().collect()[0]["count"] == 40
    assert fx.raw_feature_rows(bars, unis).count() == 21


def test_softmax(spark):
    df = spark.createDataFrame([([1.0, -1.0, -1.0],), ([-1.0, 1.0, 1.0],)], "a array<double>")
    out = [r["w"] for r in df.select(sc.softmax_col(F.col("a")).alias("w")).collect()]
    assert [round(x, 6) for x in out[0]] == [0.786986, 0.106507, 0.106507]
    assert [round(x, 6) for x in out[1]] == [0.063379, 0.468311, 0.468311]


def test_ledger_two_steps(spark):
    rows = [("S", "U", day(0), day(1), "A", "B", 0.10, -0.05, 0.5, 0.3, 0.2)]
    grid = spark.createDataFrame(rows, "strategy_id string, universe_id string, date date, "
                                       "next_date date, sym0 string, sym1 string, r0 double, "
                                       "r1 double, w0 double, w1 double, wc double")
    r = px.ledger(grid).first()
    assert r["turnover"] == pytest.approx(1.6)
    assert r["net_return"] == pytest.approx(0.0334)
    assert r["equity"] == pytest.approx(10334.0)
    assert r["ema_sharpe"] == pytest.approx(0.229416, abs=1e-6)
    assert r["reward"] == pytest.approx(0.443908, abs=1e-6)


@pytest.mark.parametrize("values,expected", [
    ([100, 110, 99, 108.9], (0.089, 5.612486, -0.1)),
    ([100, 100, 100, 100], (0.0, 0.0, 0.0)),
])
def test_series_metrics(spark, values, expected):
    df = spark.createDataFrame([("S", day(i), float(v)) for i, v in enumerate(values)],
                               "strategy_id string, date date, value double")
    m = mx.series_metrics(df, ["strategy_id"]).first()
    assert m["cumulative_return"] == pytest.approx(expected[0], abs=1e-9)
    assert m["sharpe_ratio"] == pytest.approx(expected[1], abs=1e-6)
    assert m["max_drawdown"] == pytest.approx(expected[2], abs=1e-9)


def test_latest_window_pads_with_oldest_row(spark):
    df = _wide(spark, {"a0_daily_return": [1, 2]})
    out = sc.latest_windows(df, lookback=4).first()
    firsts = out["window"][::22]
    assert firsts == [1.0, 1.0, 1.0, 2.0] and out["date"] == day(1)


@pytest.mark.parametrize("n,steps", [(22, 1), (21, 0)])
def test_evaluation_rows_need_lookback_plus_two(spark, n, steps):
    rows = [("U", day(i), "test", i, 1.0, 1.0) for i in range(n)]
    df = spark.createDataFrame(rows, "universe_id string, date date, split string, k int, "
                                     "a0_close double, a1_close double")
    assert px.evaluation_rows(df).count() == steps


def test_complete_holdings_flags_over_allocation(spark):
    ts = dt.datetime(2026, 1, 1)
    h = spark.createDataFrame([("x", "U", "A", 0.7, ts), ("x", "U", "B", 0.6, ts)],
                              "account_id string, universe_id string, symbol string, "
                              "weight double, as_of timestamp")
    legs = spark.createDataFrame([("U", "A", "B")], "universe_id string, sym0 string, sym1 string")
    r = sc.complete_holdings(h, legs).first()
    assert r["cash"] == 0.0 and r["over_allocated"] is True


def test_decayed_sum_keeps_all_earlier_blocks(spark):
    """One early value, then zeros for several blocks: the sum is that value, decayed."""
    from candlewick.functions import ewm
    d, n = 13 / 14, 1300
    rows = spark.createDataFrame([("A", i, 1.0 if i == 0 else 0.0) for i in range(n)], "k string, i long, x double")
    got = ewm.decayed_sums(rows, [("x", "s", d)], ["k"], "i").orderBy("i").toPandas()
    assert all(abs(s / d ** i - 1) < 1e-9 for i, s in zip(got.i, got.s))
