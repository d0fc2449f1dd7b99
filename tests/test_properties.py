"""Properties over random made-up price paths (Hypothesis, small example budget)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.operators import indicators as ix
from candlewick.operators import metrics as mx

D0 = dt.date(2024, 1, 1)
SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

paths = st.lists(st.floats(min_value=-0.2, max_value=0.2, allow_nan=False), min_size=30, max_size=80)


def to_bars(spark, steps, symbol="S"):
    price, rows = 100.0, []
    for i, r in enumerate(steps):
        price *= 1 + r
        rows.append((symbol, D0 + dt.timedelta(days=i), price, price, price, price, 1.0 + i % 7))
    return spark.createDataFrame(rows, "symbol string, date date, open double, high double, "
                                       "low double, close double, volume double")


def as_map(df):
    return {r["date"]: tuple(r[c] for c in df.columns if c not in ("symbol", "date"))
            for r in df.collect()}


@SETTINGS
@given(steps=paths, cut=st.integers(min_value=25, max_value=29))
def test_later_bars_never_change_earlier_indicators(spark, steps, cut):
    full = as_map(ix.indicator_columns(to_bars(spark, steps)))
    head = as_map(ix.indicator_columns(to_bars(spark, steps[:cut])))
    for d, vals in head.items():
        for a, b in zip(vals, full[d]):
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(a))


@SETTINGS
@given(steps=paths)
def test_rsi_in_unit_interval_and_order_free(spark, steps):
    bars = to_bars(spark, steps)
    shuffled = bars.orderBy(F.rand(3)).repartition(5)
    a, b = as_map(ix.indicator_columns(bars)), as_map(ix.indicator_columns(shuffled))
    assert a == b
    assert all(v[ix.INDICATORS.index("rsi") + 5] is None or 0 <= v[ix.INDICATORS.index("rsi") + 5] <= 1
               for v in a.values())


@SETTINGS
@given(steps=paths)
def test_drawdown_never_positive(spark, steps):
    series = to_bars(spark, steps).select(F.col("symbol").alias("strategy_id"), "date",
                                          F.col("close").alias("value"))
    dd = mx.with_drawdown(series, ["strategy_id"]).agg(F.max("drawdown")).first()[0]
    assert dd <= 0
