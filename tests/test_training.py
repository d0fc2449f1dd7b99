"""Evolution-strategies training on made-up two-universe price paths."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from candlewick.operators import scoring as sc
from candlewick.operators import training as tr
from candlewick.schemas import WIDE_FEATURES


def split_rows(spark, n=40):
    rng = np.random.default_rng(2)
    rows = []
    for uid in ("U1", "U2"):
        c0, c1 = 100.0, 50.0
        for i in range(n):
            c0 *= 1 + rng.normal(0.001, 0.02)
            c1 *= 1 + rng.normal(0.0, 0.03)
            rows.append((uid, dt.date(2024, 1, 1) + dt.timedelta(days=i), "train", c0, c1,
                         *rng.normal(0, 1, len(WIDE_FEATURES)).tolist()))
    schema = ("universe_id string, date date, split string, a0_close double, a1_close double, "
              + ", ".join(f"{c} double" for c in WIDE_FEATURES))
    return spark.createDataFrame(rows, schema)


def test_training_is_deterministic_and_round_trips(spark):
    rows = split_rows(spark)
    init = tr.random_network([443, 8, 3], seed=1)
    a, log = tr.train(spark, rows, init, iterations=2, population=4, seed=3)
    b, _ = tr.train(spark, rows, init, iterations=2, population=4, seed=3)
    assert [w.shape for w, _ in a.layers] == [(443, 8), (8, 3)]
    assert len(log) == 2 and all(np.isfinite(x["mean_reward"]) for x in log)
    assert np.array_equal(tr.flatten(a), tr.flatten(b))
    assert not np.array_equal(tr.flatten(a), tr.flatten(init))
    back = sc.AllocationNetwork.from_table(tr.to_param_table(spark, a, "m"))
    obs = np.random.default_rng(0).normal(size=(5, 443)).astype(np.float32)
    assert np.allclose(back.actions(obs), a.actions(obs), atol=1e-5)


def test_rollout_rewards_match_a_direct_episode(spark):
    rows = split_rows(spark)
    net = tr.random_network([443, 8, 3], seed=4)
    theta = tr.flatten(net)
    got = {(r["universe_id"], r["member"]): r["reward"]
           for r in tr.rollout_rewards(spark, rows, theta, [(443, 8), (8, 3)], 2, 0.0, 1).collect()}
    pdf = rows.toPandas().sort_values("date")
    for uid, g in pdf.groupby("universe_id"):
        want = tr.episode_reward(net, g[WIDE_FEATURES].to_numpy().astype(np.float32),
                                 g.a0_close.to_numpy(), g.a1_close.to_numpy())
        assert got[(uid, 0)] == pytest.approx(want) and got[(uid, 1)] == pytest.approx(want)


def test_episodes_that_run_together_equal_single_ones():
    chance = np.random.default_rng(5)
    net = tr.random_network([443, 16, 8, 3], seed=6)
    episodes = [(chance.normal(size=(n, 22)).astype(np.float32), 100 + chance.random(n), 50 + chance.random(n))
                for n in (150, 21, 22, 0, 86, 85, 20, 149)]
    assert tr.episode_rewards(net, episodes) == pytest.approx([tr.episode_reward(net, *e) for e in episodes], rel=1e-9)
