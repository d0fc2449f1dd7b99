"""Fixed mixes, confidence of excess returns, known bars and database inserts against plain versions of their rules.

All bars are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.operators import lookahead, metrics, portfolio
from candlewick.plans import queries

CHANCE = random.Random(17)
START = dt.date(2025, 1, 1)
BAR = "seq long, symbol string, date date, open double, high double, low double, close double, volume double, fetched_at timestamp"


def test_best_fixed_mix_equals_a_ledger_for_each_mix(spark, sf001):
    rows = queries.decisions(spark, sf001).where("universe_id in ('AUR-BRX', 'AUR-CYN', 'BRX-CYN')").cache()
    found = {r.universe_id: r for r in portfolio.best_fixed_mix(rows).collect()}
    mixes = spark.createDataFrame([(i / 10, j / 10, (10 - i - j) / 10) for i in range(11) for j in range(11 - i)], "w0 double, w1 double, wc double")
    grid = (rows.where("split = 'train'").join(F.broadcast(mixes), F.lit(True))
            .withColumn("strategy_id", F.concat_ws("|", "universe_id", "w0", "w1")))
    totals = portfolio.ledger(grid).groupBy("universe_id", "w0", "w1", "wc").agg(F.sum("reward").alias("total")).collect()
    for name, best in found.items():
        mine = [r for r in totals if r.universe_id == name]
        want = max(mine, key=lambda r: (round(r.total, 9), r.wc, r.w0))
        assert len(mine) == 66 and (best.w0, best.w1, best.cash) == (want.w0, want.w1, want.wc)
        assert best.train_reward == pytest.approx(want.total, rel=1e-8)
    assert len(found) == 3
    changed = rows.withColumn("r0", F.when(F.col("split") == "test", -0.5).otherwise(F.col("r0")))
    assert {r.universe_id: r for r in portfolio.best_fixed_mix(changed).collect()} == found
    rows.unpersist()


def test_confidence_bounds_hold_their_shares(spark):
    series = {"even": [0.25] * 40, "one": [0.5], "two": [-1.0, 1.0], "coin": [0.0, 1.0] * 8, "many": [CHANCE.gauss(0, 1) for _ in range(500)]}
    rows = [(name, START + dt.timedelta(days=i), x) for name, values in series.items() for i, x in enumerate(values)]
    table = spark.createDataFrame(rows, "strategy_id string, date date, excess double")
    found = {r.strategy_id: r for r in metrics.mean_confidence(table).collect()}
    assert found == {r.strategy_id: r for r in metrics.mean_confidence(table.repartition(5)).collect()}
    for name, values in series.items():
        r = found[name]
        assert r.n == len(values) and r.mean_excess == pytest.approx(np.mean(values)) and min(values) <= r.lower <= r.upper <= max(values)
        means = np.random.default_rng(1).choice(values, (40_000, len(values))).mean(axis=1)
        for bound, share in ((r.lower, 0.025), (r.upper, 0.975)):
            assert (means < bound - 1e-12).mean() <= share + 0.01 and (means <= bound + 1e-12).mean() >= share - 0.01
    assert (found["even"].lower, found["even"].upper, found["one"].lower) == (0.25, 0.25, 0.5)


def landed_bars() -> list[tuple]:
    rows = []
    for symbol in ("A", "a", "B"):
        for i in range(90):
            if CHANCE.random() < 0.1:
                continue
            day = START + dt.timedelta(days=i)
            for _ in range(CHANCE.choice([1, 1, 1, 2, 3])):
                late = CHANCE.choice([24, 26, 48, 49, 24 * CHANCE.randint(3, 40)]) if CHANCE.random() < 0.5 else 25
                if 40 <= i < 60 and symbol == "A":
                    late += 24 * 15
                at = dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=late)
                close = None if CHANCE.random() < 0.05 else CHANCE.choice([0.0, CHANCE.uniform(1, 9)]) if CHANCE.random() < 0.05 else CHANCE.uniform(1, 9)
                rows.append((len(rows), symbol, day, 1.0, 2.0, 0.5, close, 3.0, at))
    return rows


def test_known_bars_equal_a_search_for_each_day(spark):
    rows = landed_bars()

    def momentum(day: dt.date, symbol: str, until: dt.datetime) -> tuple:
        closes = {r[2]: r[6] for r in sorted(rows, key=lambda r: (r[8], r[0])) if r[1] == symbol and r[2] <= day and r[8] <= until and r[6] is not None}
        if day not in closes:
            return None, None
        earlier = sorted(closes)[:-1]
        base = closes[earlier[-10]] if len(earlier) >= 10 else None
        return closes[day], closes[day] / base - 1 if base else None

    found = lookahead.known_and_final(spark.createDataFrame(rows, BAR)).collect()
    assert len(found) == len({r[1:3] for r in rows if r[6] is not None})
    for r in found:
        known = momentum(r.date, r.symbol, dt.datetime.combine(r.date, dt.time()) + dt.timedelta(hours=48))
        final = momentum(r.date, r.symbol, dt.datetime.max)
        assert (r.known_close, r.final_close) == (known[0], final[0])
        assert r.known_momentum == (None if known[1] is None else pytest.approx(known[1]))
        if final[1] is not None:
            assert r.final_momentum == pytest.approx(final[1])
    assert sum(r.known_momentum is not None for r in found) > 50
