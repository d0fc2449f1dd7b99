"""Fitting an allocation network by evolution strategies over many universes.

Evolution strategies treat the trading episode as a black box: each
iteration perturbs the network's parameters with antithetic Gaussian noise
(``theta + sigma * eps`` and ``theta - sigma * eps``), runs the closed-loop
episode of every perturbation on every universe's train split, and moves
``theta`` along the reward-weighted noise.

On Spark the rollouts are the work: each ``applyInPandas`` group evaluates
all perturbations on the train rows of a few dozen universes, which take
their steps together (at most one row per universe and day), and only the
per-perturbation reward totals, one small row each, are aggregated.  Noise
is regenerated from seeds wherever it is needed, so no noise vector is
shipped; the parameter vector, whose size is fixed by the architecture, is
broadcast once per iteration.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.scoring import ACTION_HIGH, ACTION_LOW, AllocationNetwork, softmax_np
from candlewick.schemas import (EMA_RATE, FEE, LOOKBACK, RETURN_COEF, SHARPE_COEF,
                                TURNOVER_PENALTY, VARIANCE_FLOOR, WIDE_FEATURES)
from candlewick.session import ship_package


ARCHITECTURE = [443, 256, 256, 128, 3]
#: Universes whose episodes run together, and steps whose features are prepared at once: both bound a task's memory.
TOGETHER, AHEAD = 32, 64


def random_network(sizes: list[int] = ARCHITECTURE, seed: int = 0) -> AllocationNetwork:
    """A tanh network with scaled Gaussian weights and zero biases."""
    rng = np.random.default_rng(seed)
    return AllocationNetwork([(rng.standard_normal((n_in, n_out)) / np.sqrt(n_in), np.zeros(n_out))
                              for n_in, n_out in zip(sizes[:-1], sizes[1:])])


def flatten(net: AllocationNetwork) -> np.ndarray:
    return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in net.layers])


def unflatten(theta: np.ndarray, shapes: list[tuple[int, int]]) -> AllocationNetwork:
    layers, at = [], 0
    for n_in, n_out in shapes:
        w = theta[at:at + n_in * n_out].reshape(n_in, n_out)
        at += n_in * n_out
        b = theta[at:at + n_out]
        at += n_out
        layers.append((w, b))
    return AllocationNetwork(layers)


def noise(seed: int, size: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal(size)


def episode_rewards(net: AllocationNetwork, episodes: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
                    lookback: int = LOOKBACK) -> np.ndarray:
    """Total step reward of closed-loop episodes, each given by its features and two closes.

    The episodes take their steps together, so that each layer is one matrix
    product for all of them.  Only the held weights depend on earlier steps:
    the first layer's part that comes from features is computed for
    ``AHEAD`` steps at once.
    """
    episodes = [(np.asarray(f, np.float64), c0, c1) for f, c0, c1 in episodes]
    # Longest first: those that still run are always the first ones.
    order = sorted(range(len(episodes)), key=lambda i: -len(episodes[i][0]))
    steps = np.array([len(episodes[i][0]) - 1 - lookback for i in order])
    n = len(order)
    held, total = np.tile([0.0, 0.0, 1.0], (n, 1)), np.zeros(n)
    a, b = np.zeros(n), np.zeros(n)
    (first, bias), later = net.layers[0], AllocationNetwork(net.layers[1:])
    seen = first.shape[0] - held.shape[1]
    for start in range(0, max(steps, default=0), AHEAD):
        running = int((steps > start).sum())
        ahead = np.zeros((AHEAD, running, len(bias)))
        returns = np.zeros((AHEAD, running, 2))
        for u in range(running):
            feats, c0, c1 = episodes[order[u]]
            many = min(AHEAD, steps[u] - start)
            windows = np.lib.stride_tricks.sliding_window_view(feats[start:start + many + lookback - 1].reshape(-1), seen)[::feats.shape[1]]
            ahead[:many, u] = windows @ first[:seen] + bias
            k = start + lookback + np.arange(many)
            returns[:many, u] = np.stack([(c[k + 1] - c[k]) / c[k] for c in (c0, c1)], axis=1)
        for i in range(min(AHEAD, int(steps[0]) - start)):
            m = int((steps > start + i).sum())
            hidden = ahead[i, :m] + held[:m].astype(np.float32) @ first[seen:]
            new = softmax_np(later.actions(np.tanh(hidden)) if later.layers else np.clip(hidden, ACTION_LOW, ACTION_HIGH))
            cost = FEE * np.abs(new - held[:m]).sum(axis=1)
            net_ret = (new[:, :2] * returns[i, :m]).sum(axis=1) - cost
            a[:m] = (1 - EMA_RATE) * a[:m] + EMA_RATE * net_ret
            b[:m] = (1 - EMA_RATE) * b[:m] + EMA_RATE * net_ret ** 2
            ema = a[:m] / np.sqrt(np.maximum(b[:m] - a[:m] * a[:m], VARIANCE_FLOOR))
            total[:m] += SHARPE_COEF * ema + RETURN_COEF * net_ret - TURNOVER_PENALTY * cost
            held[:m] = new
    out = np.zeros(n)
    out[order] = total
    return out


def episode_reward(net: AllocationNetwork, feats: np.ndarray, c0: np.ndarray, c1: np.ndarray,
                   lookback: int = LOOKBACK) -> float:
    """Total step reward of one closed-loop episode over a split's rows."""
    held = np.array([0.0, 0.0, 1.0])
    a = b = total = 0.0
    for k in range(lookback, len(feats) - 1):
        obs = np.concatenate([feats[k - lookback:k].reshape(-1), held.astype(np.float32)])
        new = softmax_np(net.actions(obs[None, :])[0])
        r = np.array([(c0[k + 1] - c0[k]) / c0[k], (c1[k + 1] - c1[k]) / c1[k], 0.0])
        turnover = float(np.abs(new - held).sum())
        cost = FEE * turnover
        net_ret = float(new @ r) - cost
        a = (1 - EMA_RATE) * a + EMA_RATE * net_ret
        b = (1 - EMA_RATE) * b + EMA_RATE * net_ret ** 2
        ema = a / np.sqrt(max(b - a * a, VARIANCE_FLOOR))
        total += SHARPE_COEF * ema + RETURN_COEF * net_ret - TURNOVER_PENALTY * cost
        held = new
    return total


ROLLOUTS = T.StructType([
    T.StructField("universe_id", T.StringType()),
    T.StructField("member", T.IntegerType()),
    T.StructField("reward", T.DoubleType()),
])


def rollout_rewards(spark: SparkSession, train_rows: DataFrame, theta: np.ndarray,
                    shapes: list[tuple[int, int]], population: int, sigma: float,
                    seed: int) -> DataFrame:
    """Episode reward of every perturbation on every universe (one row each).

    Members ``2j`` and ``2j + 1`` use ``+eps_j`` and ``-eps_j``.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast((theta, shapes))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        base, dims = bc.value
        names, episodes = [], []
        for name, rows in pdf.sort_values(["universe_id", "date"]).groupby("universe_id"):
            names.append(name)
            episodes.append((rows[WIDE_FEATURES].to_numpy(dtype=np.float32), rows["a0_close"].to_numpy(dtype=np.float64),
                             rows["a1_close"].to_numpy(dtype=np.float64)))
        out = []
        for j in range(population // 2):
            eps = noise(seed * 100_003 + j, base.size)
            for sign, member in ((1.0, 2 * j), (-1.0, 2 * j + 1)):
                totals = episode_rewards(unflatten(base + sign * sigma * eps, dims), episodes)
                out += [(name, member, total) for name, total in zip(names, totals)]
        return pd.DataFrame(out, columns=ROLLOUTS.fieldNames())

    cols = ["universe_id", "date", "a0_close", "a1_close", *WIDE_FEATURES]
    # Universes are numbered by their hash; each group holds about TOGETHER of them.
    groups = max(1, -(-train_rows.select("universe_id").distinct().count() // TOGETHER))
    groups = max(groups, spark.sparkContext.defaultParallelism)
    dealt = train_rows.select(*cols).withColumn("_group", F.pmod(F.xxhash64("universe_id"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(run, ROLLOUTS)


def train(spark: SparkSession, split_rows: DataFrame, init: AllocationNetwork,
          iterations: int = 2, population: int = 8, sigma: float = 0.02,
          learning_rate: float = 0.01, seed: int = 7) -> tuple[AllocationNetwork, list[dict]]:
    """Evolution-strategies fit on the train split; returns the network and a log.

    Rewards are summed over universes per perturbation and rank-normalised
    before the update, which keeps the step size independent of reward
    scale.
    """
    if population < 2 or population % 2:
        raise ValueError("population must be an even number of at least 2")
    train_rows = split_rows.where(F.col("split") == "train")
    shapes = [w.shape for w, _ in init.layers]
    theta = flatten(init)
    log = []
    for it in range(iterations):
        it_seed = seed * 1_000 + it
        rewards = (rollout_rewards(spark, train_rows, theta, shapes, population, sigma, it_seed)
                   .groupBy("member").agg(F.sum("reward").alias("reward"))
                   .orderBy("member").collect())
        totals = np.array([r["reward"] for r in rewards])
        ranks = totals.argsort().argsort().astype(np.float64)
        centred = ranks / max(len(ranks) - 1, 1) - 0.5
        step = np.zeros_like(theta)
        for j in range(population // 2):
            step += (centred[2 * j] - centred[2 * j + 1]) * noise(it_seed * 100_003 + j, theta.size)
        theta = theta + learning_rate / (population * sigma) * step
        log.append({"iteration": it, "mean_reward": float(totals.mean()),
                    "best_reward": float(totals.max())})
    return unflatten(theta, shapes), log


def to_param_table(spark: SparkSession, net: AllocationNetwork, model_id: str) -> DataFrame:
    """The network in the parameter-table layout scoring reads."""
    schema = T.StructType([
        T.StructField("model_id", T.StringType()), T.StructField("layer", T.IntegerType()),
        T.StructField("kind", T.StringType()), T.StructField("in_idx", T.IntegerType()),
        T.StructField("out_idx", T.IntegerType()), T.StructField("value", T.FloatType()),
    ])
    frames = []
    for layer, (w, b) in enumerate(net.layers):
        i, j = np.meshgrid(np.arange(w.shape[0]), np.arange(w.shape[1]), indexing="ij")
        frames.append(pd.DataFrame({"model_id": model_id, "layer": layer, "kind": "kernel",
                                    "in_idx": i.ravel(), "out_idx": j.ravel(),
                                    "value": w.ravel().astype(np.float32)}))
        frames.append(pd.DataFrame({"model_id": model_id, "layer": layer, "kind": "bias",
                                    "in_idx": pd.array([None] * len(b), dtype="Int32"),
                                    "out_idx": np.arange(len(b)), "value": b.astype(np.float32)}))
    pdf = pd.concat(frames, ignore_index=True)
    pdf["in_idx"] = pdf["in_idx"].astype("Int32")
    pdf["layer"] = pdf["layer"].astype("int32")
    pdf["out_idx"] = pdf["out_idx"].astype("int32")
    rows = [tuple(None if v is pd.NA else v for v in row) for row in pdf.astype(object).itertuples(index=False)]
    return spark.createDataFrame(rows, schema)
