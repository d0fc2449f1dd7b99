"""The allocation network against a direct NumPy forward pass, made-up weights built here."""

from __future__ import annotations

import numpy as np
import pytest

from candlewick.operators import scoring as sc


def params_df(spark, sizes, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for layer, (n_in, n_out) in enumerate(zip(sizes[:-1], sizes[1:])):
        w = rng.normal(0, 0.5, (n_in, n_out))
        b = rng.normal(0, 0.1, n_out)
        rows += [("m", layer, "kernel", i, j, float(w[i, j])) for i in range(n_in) for j in range(n_out)]
        rows += [("m", layer, "bias", None, j, float(b[j])) for j in range(n_out)]
    return spark.createDataFrame(rows, "model_id string, layer int, kind string, in_idx int, "
                                       "out_idx int, value float")


def test_network_assembly_and_scoring(spark):
    sizes = [7, 5, 4, 3]
    params = params_df(spark, sizes)
    net = sc.AllocationNetwork.from_table(params)
    assert [w.shape for w, _ in net.layers] == [(7, 5), (5, 4), (4, 3)]
    rng = np.random.default_rng(1)
    obs = rng.normal(0, 2, (40, 7)).astype(np.float32)
    df = spark.createDataFrame([(i, obs[i].tolist()) for i in range(40)], "id int, obs array<float>")
    got = {r["id"]: r["action"] for r in sc.score(spark, df, net).collect()}
    p = params.toPandas()
    h = obs.astype(np.float64)
    for layer in range(3):
        part = p[p.layer == layer]
        w = np.zeros((sizes[layer], sizes[layer + 1]))
        for r in part[part.kind == "kernel"].itertuples():
            w[int(r.in_idx), r.out_idx] = r.value
        b = np.zeros(sizes[layer + 1])
        for r in part[part.kind == "bias"].itertuples():
            b[r.out_idx] = r.value
        h = h @ w + b
        if layer < 2:
            h = np.tanh(h)
    want = np.clip(h, -1, 1)
    for i in range(40):
        assert got[i] == pytest.approx(want[i].tolist(), abs=1e-6)


def test_parameter_table_size_is_checked(spark):
    with pytest.raises(ValueError):
        sc.AllocationNetwork.from_table(params_df(spark, [3, 2]), max_params=4)


def test_recommendations_stay_in_the_clipped_band(spark, sf001):
    from candlewick.plans import queries as q
    rows = q.recommend_weights(spark, sf001).collect()
    assert rows
    by_account = {}
    for r in rows:
        assert 0.0634 <= r["weight"] <= 0.7870
        by_account.setdefault(r["account_id"], []).append(r["weight"])
    assert all(abs(sum(v) - 1) < 1e-9 and len(v) == 3 for v in by_account.values())


def test_lookback_vector_layout(spark, sf001):
    from pyspark.sql import functions as F
    from candlewick.plans import queries as q
    obs = q.lookback_vectors(spark, sf001)
    assert obs.where(F.size("obs") != 443).count() == 0
    led = q.strategy_ledger(spark, sf001)
    assert obs.count() == led.count()
