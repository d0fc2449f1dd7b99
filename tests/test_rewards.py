"""Episode totals against a direct replay of the step log, made-up logs built here."""

from __future__ import annotations

import datetime as dt
import random

from candlewick.operators import rewards as rw


def brute(rows):
    seen = {}
    for run, step, reward, done in rows:
        seen[(run, step)] = (reward, done)
    out = {}
    for run in sorted({r for r, _ in seen}):
        steps = sorted(s for r, s in seen if r == run)
        ep, n, tot = 1, 0, 0.0
        for s in steps:
            reward, done = seen[(run, s)]
            n, tot = n + 1, tot + reward
            if done:
                out[(run, ep)] = (n, tot)
                ep, n, tot = ep + 1, 0, 0.0
    return out


def make_log(seed: int):
    rnd = random.Random(seed)
    rows = []
    for run in (1, 2, 3):
        n = rnd.randint(5, 60)
        for step in range(1, n + 1):
            rows.append((run, step, round(rnd.uniform(-1, 1), 4), rnd.random() < 0.15))
    replays = [r for r in rows if rnd.random() < 0.2]
    rows += replays
    rnd.shuffle(rows)
    return rows


def test_totals_match_replay_with_small_buckets(spark):
    rows = make_log(11)
    df = spark.createDataFrame([(r, s, w, d, dt.datetime(2026, 1, 1)) for r, s, w, d in rows],
                               "run_id long, step long, reward double, done boolean, logged_at timestamp")
    for bucket in (3, 7, 4096):
        got = {(r["run_id"], r["episode"]): (r["steps"], r["total_reward"])
               for r in rw.episode_totals(df, bucket).collect()}
        want = brute(rows)
        assert got.keys() == want.keys()
        for k in want:
            assert got[k][0] == want[k][0]
            assert abs(got[k][1] - want[k][1]) < 1e-9


def test_block_means_keep_complete_blocks_only(spark):
    totals = spark.createDataFrame([(1, e, 1, float(e)) for e in range(1, 13)],
                                   "run_id long, episode long, steps long, total_reward double")
    out = sorted((r["block"], r["last_episode"], r["mean_total"])
                 for r in rw.block_means(totals, 5).collect())
    assert out == [(1, 5, 3.0), (2, 10, 8.0)]
