"""Model inputs, batch scoring with the allocation network, and recommendations.

Observations are 443 float32 values: 20 feature rows of 22 values, oldest
first, then the three weights held (first asset, second asset, cash).

The network is a small dense tanh MLP (443-256-256-128-3) stored as a
parameter table.  Its size is fixed by its architecture, not by the data,
so it is collected once on the driver behind a size check, broadcast, and
rebuilt at most once per Python worker.  Observations stream through
``mapInPandas`` in Arrow batches, one matrix product per layer per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.features import feature_array
from candlewick.schemas import (CASH, EMA_RATE, FEE, INITIAL_BALANCE, LOOKBACK, RETURN_COEF,
                                SHARPE_COEF, TURNOVER_PENALTY, VARIANCE_FLOOR, WIDE_FEATURES)
from candlewick.session import ship_package

MAX_PARAMS = 20_000_000  # refuse to broadcast a parameter table larger than this
ACTION_LOW, ACTION_HIGH = -1.0, 1.0
OBS_TYPE = T.ArrayType(T.FloatType())


# ---------------------------------------------------------------- network


class AllocationNetwork:
    """Dense layers ``(W, b)``; tanh on all but the last; actions clipped."""

    def __init__(self, layers: list[tuple[np.ndarray, np.ndarray]]):
        self.layers = layers

    @property
    def n_inputs(self) -> int:
        return self.layers[0][0].shape[0]

    @classmethod
    def from_table(cls, params: DataFrame, model_id: str | None = None,
                   max_params: int = MAX_PARAMS) -> AllocationNetwork:
        """Assemble the network from a ``policy_params`` table.

        Kernel rows carry ``(layer, in_idx, out_idx, value)``; bias rows have
        a null ``in_idx``.  The table is collected only after its row count
        is checked against ``max_params``.
        """
        if model_id is None:
            ids = params.select("model_id").distinct().limit(2).collect()
            if len(ids) != 1:
                raise ValueError("give model_id: the table holds several models")
            model_id = ids[0][0]
        rows = params.where(F.col("model_id") == model_id).select(
            "layer", "kind", "in_idx", "out_idx", "value")
        n = rows.count()
        if n > max_params:
            raise ValueError(f"model has {n} parameters, above the broadcast limit {max_params}")
        pdf = rows.toPandas()
        layers = []
        for layer in sorted(pdf["layer"].unique()):
            part = pdf[pdf["layer"] == layer]
            ker = part[part["kind"] == "kernel"]
            bias = part[part["kind"] == "bias"]
            n_in = int(ker["in_idx"].max()) + 1
            n_out = int(part["out_idx"].max()) + 1
            w = np.zeros((n_in, n_out), dtype=np.float64)
            w[ker["in_idx"].astype(int).to_numpy(), ker["out_idx"].astype(int).to_numpy()] = \
                ker["value"].astype(np.float64).to_numpy()
            b = np.zeros(n_out, dtype=np.float64)
            b[bias["out_idx"].astype(int).to_numpy()] = bias["value"].astype(np.float64).to_numpy()
            layers.append((w, b))
        return cls(layers)

    def actions(self, obs: np.ndarray) -> np.ndarray:
        """Deterministic actions for a batch of observations, in float64."""
        h = np.asarray(obs, dtype=np.float64)
        last = len(self.layers) - 1
        for i, (w, b) in enumerate(self.layers):
            h = h @ w + b
            if i < last:
                h = np.tanh(h)
        return np.clip(h, ACTION_LOW, ACTION_HIGH)


_WORKER_CACHE: dict[int, AllocationNetwork] = {}


def _network(bc) -> AllocationNetwork:
    """The broadcast network, built once per Python worker process.

    The worker keeps one copy of each broadcast value, so its identity keys
    the cache.
    """
    layers = bc.value
    net = _WORKER_CACHE.get(id(layers))
    if net is None:
        net = AllocationNetwork(layers)
        _WORKER_CACHE[id(layers)] = net
    return net


def broadcast_network(spark: SparkSession, net: AllocationNetwork):
    ship_package(spark)
    return spark.sparkContext.broadcast(net.layers)


def softmax_np(a: np.ndarray) -> np.ndarray:
    e = np.exp(a - a.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def score(spark: SparkSession, observations: DataFrame, net: AllocationNetwork,
          obs_col: str = "obs", out_col: str = "action") -> DataFrame:
    """Add the network's clipped action (``array<float>``) to every observation row."""
    bc = broadcast_network(spark, net)
    fields = [f for f in observations.schema.fields if f.name != obs_col]
    schema = T.StructType([*fields, T.StructField(out_col, T.ArrayType(T.FloatType()))])
    keep = [f.name for f in fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _network(bc)
        for pdf in batches:
            out = pdf[keep].copy()
            if len(pdf):
                x = np.stack(pdf[obs_col].to_numpy()).astype(np.float32)
                acts = model.actions(x).astype(np.float32)
                out[out_col] = list(acts)
            else:
                out[out_col] = pd.Series([], dtype=object)
            yield out

    return observations.mapInPandas(run, schema)


# ---------------------------------------------------------------- arrays


def softmax_col(a: Column) -> Column:
    """Softmax of a numeric array, ``exp(x - max) / sum(exp(x - max))``."""
    m = F.array_max(a)
    e = F.transform(a, lambda x: F.exp(x.cast("double") - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / total)


def as_float_array(c: Column) -> Column:
    return c.cast(OBS_TYPE)


def lookback_rows(split_rows: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Per test-split decision row, the previous ``lookback`` rows flattened.

    Adds ``window`` (``lookback * 22`` doubles, oldest row first, the row
    itself excluded) to test rows with ``k >= lookback``.
    """
    test = split_rows.where(F.col("split") == "test").select(
        "universe_id", "date", "k", feature_array().alias("_vec"))
    frame = Window.partitionBy("universe_id").orderBy("date").rowsBetween(-lookback, -1)
    test = test.withColumn("_hist", F.collect_list("_vec").over(frame))
    return test.where(F.col("k") >= lookback).select(
        "universe_id", "date", F.flatten("_hist").alias("window"))


def lookback_vectors(split_rows: DataFrame, ledger_rows: DataFrame,
                     lookback: int = LOOKBACK) -> DataFrame:
    """Per strategy decision, 20 previous feature rows then the weights held before.

    Windows are far larger than the planner takes an array to be: their join merges.
    """
    windows = lookback_rows(split_rows, lookback)
    held = ledger_rows.select("strategy_id", "universe_id", "date", "p0", "p1", "pc")
    joined = held.join(windows.hint("merge"), ["universe_id", "date"])
    obs = F.concat(F.col("window"), F.array("p0", "p1", "pc"))
    return joined.select("strategy_id", "date", as_float_array(obs).alias("obs"))


def latest_windows(feature_rows: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Per universe, its newest ``lookback`` feature rows, padded in front if short.

    Returns ``universe_id, date`` (newest feature date) and ``window``
    (``lookback * 22`` doubles, oldest first).  Only the newest rows of each
    universe are kept before grouping (a window top-k), so a group never
    holds more than ``lookback`` rows.
    """
    w = Window.partitionBy("universe_id").orderBy(F.col("date").desc())
    top = (feature_rows.select("universe_id", "date", feature_array().alias("_vec"))
           .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= lookback))
    grouped = top.groupBy("universe_id").agg(
        F.max("date").alias("date"),
        F.sort_array(F.collect_list(F.struct("date", "_vec"))).alias("_rows"))
    vecs = F.transform("_rows", lambda r: r["_vec"])
    pad = F.array_repeat(F.element_at(vecs, 1), F.lit(lookback) - F.size(vecs))
    return grouped.select("universe_id", "date", F.flatten(F.concat(pad, vecs)).alias("window"))


def complete_holdings(holdings: DataFrame, legs: DataFrame) -> DataFrame:
    """Per account, the latest snapshot's risky weights and the implied cash.

    A symbol absent from the snapshot or with a null weight counts 0; copies
    count once; of several different weights for a symbol the largest wins.
    ``cash = max(0, 1 - w0 - w1)``; ``over_allocated`` flags ``w0 + w1 > 1``.
    Two aggregations (per snapshot, then latest snapshot per account), both
    combined map-side.
    """
    tagged = holdings.join(legs, "universe_id")
    s = F.col("symbol")
    snaps = tagged.groupBy("account_id", "universe_id", "as_of").agg(
        F.coalesce(F.max(F.when(s == F.col("sym0"), F.col("weight"))), F.lit(0.0)).alias("w0"),
        F.coalesce(F.max(F.when(s == F.col("sym1"), F.col("weight"))), F.lit(0.0)).alias("w1"))
    latest = snaps.groupBy("account_id").agg(
        F.max_by(F.struct("universe_id", "as_of", "w0", "w1"), "as_of").alias("_s"))
    out = latest.select("account_id", "_s.universe_id", "_s.as_of", "_s.w0", "_s.w1")
    risky = F.col("w0") + F.col("w1")
    return out.withColumns({"cash": F.greatest(F.lit(0.0), F.lit(1.0) - risky),
                            "over_allocated": risky > 1})


def account_observations(windows: DataFrame, holdings_now: DataFrame) -> DataFrame:
    """Serving input per account: its universe's latest window, then its holdings."""
    joined = holdings_now.join(windows.withColumnRenamed("date", "feature_date"), "universe_id")
    obs = F.concat(F.col("window"), F.array("w0", "w1", "cash"))
    return joined.select("account_id", "universe_id", F.col("feature_date").alias("date"),
                         as_float_array(obs).alias("obs"), "w0", "w1", "cash")


def recommendations(scored: DataFrame, legs: DataFrame) -> DataFrame:
    """Long recommendations: one row per account and leg, with the change."""
    df = scored.join(legs, "universe_id").withColumn("_w", softmax_col(F.col("action")))
    entries = F.array(
        F.struct(F.col("sym0").alias("symbol"), F.col("_w")[0].alias("weight"),
                 F.col("w0").alias("current")),
        F.struct(F.col("sym1").alias("symbol"), F.col("_w")[1].alias("weight"),
                 F.col("w1").alias("current")),
        F.struct(F.lit(CASH).alias("symbol"), F.col("_w")[2].alias("weight"),
                 F.col("cash").alias("current")))
    out = df.select("account_id", "universe_id", "date", "sym0", "sym1", F.inline(entries))
    return out.withColumn("weight_change", F.col("weight") - F.col("current"))


def recommendation_json(recs: DataFrame, places: int = 4) -> DataFrame:
    """Per account, ``{"date": ..., "<sym0>": w0, "<sym1>": w1, "cash": wc}``.

    Weights are rounded, not renormalised; leg keys are lower-case symbols.
    """
    wide = recs.groupBy("account_id", "date", "sym0", "sym1").agg(
        *[F.max(F.when(F.col("symbol") == F.col(s), F.col("weight"))).alias(f"_{i}")
          for i, s in enumerate(["sym0", "sym1"])],
        F.max(F.when(F.col("symbol") == CASH, F.col("weight"))).alias("_2"))
    # One object for each member, joined without their braces: two symbols may have the same name in lower case.
    members = F.array(F.to_json(F.struct(F.date_format("date", "yyyy-MM-dd").alias("date"))),
                      *[F.to_json(F.create_map(name, F.round(weight, places)))
                        for name, weight in ((F.lower("sym0"), "_0"), (F.lower("sym1"), "_1"), (F.lit("cash"), "_2"))])
    inside = F.transform(members, lambda m: F.substr(m, F.lit(2), F.length(m) - 2))
    return wide.select("account_id", F.concat(F.lit("{"), F.array_join(F.filter(inside, lambda m: m != ""), ","), F.lit("}")).alias("json"))


def recommendation_messages(recs: DataFrame, places: int = 4) -> DataFrame:
    """Per account, 'Recommended allocation for DATE: SYM0 x%, SYM1 y%, CASH z%'."""
    order = (F.when(F.col("symbol") == F.col("sym0"), 0)
             .when(F.col("symbol") == F.col("sym1"), 1).otherwise(2))
    part = F.format_string("%s %.2f%%", F.col("symbol"), F.round("weight", places) * 100)
    grouped = recs.groupBy("account_id", "date").agg(
        F.sort_array(F.collect_list(F.struct(order.alias("o"), part.alias("p")))).alias("_parts"))
    text = F.concat(F.lit("Recommended allocation for "), F.date_format("date", "yyyy-MM-dd"),
                    F.lit(": "), F.array_join(F.transform("_parts", lambda x: x["p"]), ", "))
    return grouped.select("account_id", text.alias("message"))


def momentum_softmax(feature_rows: DataFrame) -> DataFrame:
    """Weights from the previous feature date's raw momentum (cash scores 0)."""
    w = Window.partitionBy("universe_id").orderBy("date")
    prev = feature_rows.withColumns({"_m0": F.lag("a0_momentum").over(w),
                                     "_m1": F.lag("a1_momentum").over(w)})
    prev = prev.where(F.col("_m0").isNotNull() & F.col("_m1").isNotNull())
    wts = softmax_col(F.array("_m0", "_m1", F.lit(0.0)))
    df = prev.select("universe_id", "date", "sym0", "sym1", wts.alias("_w"))
    legs = F.array(F.struct(F.col("sym0").alias("symbol"), F.col("_w")[0].alias("weight")),
                   F.struct(F.col("sym1").alias("symbol"), F.col("_w")[1].alias("weight")),
                   F.struct(F.lit(CASH).alias("symbol"), F.col("_w")[2].alias("weight")))
    return df.select("universe_id", "date", F.inline(legs))


# ---------------------------------------------------------------- closed loop

BACKTEST_SCHEMA = T.StructType([
    T.StructField("universe_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("w0", T.DoubleType()),
    T.StructField("w1", T.DoubleType()),
    T.StructField("cash", T.DoubleType()),
    T.StructField("net_return", T.DoubleType()),
    T.StructField("equity", T.DoubleType()),
    T.StructField("ema_sharpe", T.DoubleType()),
    T.StructField("reward", T.DoubleType()),
])


def policy_backtest(spark: SparkSession, split_rows: DataFrame, net: AllocationNetwork,
                    lookback: int = LOOKBACK, fee: float = FEE, initial: float = INITIAL_BALANCE,
                    eta: float = EMA_RATE, penalty: float = TURNOVER_PENALTY) -> DataFrame:
    """Closed-loop run of the network over each universe's test split.

    Each decision's weights become the next observation's held weights, so
    the run is sequential within a universe; universes run in parallel, one
    ``applyInPandas`` group each.  A group is one universe's test split,
    at most one row per calendar day.
    """
    bc = broadcast_network(spark, net)
    test = split_rows.where(F.col("split") == "test").select(
        "universe_id", "date", "k", "a0_close", "a1_close", *WIDE_FEATURES)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        model = _network(bc)
        pdf = pdf.sort_values("date").reset_index(drop=True)
        t = len(pdf)
        if t <= lookback + 1:
            return pd.DataFrame(columns=[f.name for f in BACKTEST_SCHEMA.fields])
        feats = pdf[WIDE_FEATURES].to_numpy(dtype=np.float64).astype(np.float32)
        c0 = pdf["a0_close"].to_numpy(dtype=np.float64)
        c1 = pdf["a1_close"].to_numpy(dtype=np.float64)
        held = np.array([0.0, 0.0, 1.0])
        equity, a, b = initial, 0.0, 0.0
        out = []
        for k in range(lookback, t - 1):
            obs = np.concatenate([feats[k - lookback:k].reshape(-1), held.astype(np.float32)])
            new = softmax_np(model.actions(obs[None, :])[0])
            r = np.array([(c0[k + 1] - c0[k]) / c0[k], (c1[k + 1] - c1[k]) / c1[k], 0.0])
            turnover = float(np.abs(new - held).sum())
            cost = fee * turnover
            net_ret = float(new @ r) - cost
            equity *= 1.0 + net_ret
            a = (1 - eta) * a + eta * net_ret
            b = (1 - eta) * b + eta * net_ret ** 2
            ema = a / np.sqrt(max(b - a * a, VARIANCE_FLOOR))
            reward = SHARPE_COEF * ema + RETURN_COEF * net_ret - penalty * cost
            out.append((pdf["universe_id"].iat[0], pdf["date"].iat[k], new[0], new[1], new[2],
                        net_ret, equity, ema, reward))
            held = new
        return pd.DataFrame(out, columns=[f.name for f in BACKTEST_SCHEMA.fields])

    return test.groupBy("universe_id").applyInPandas(run, BACKTEST_SCHEMA)
