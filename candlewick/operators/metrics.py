"""Performance metrics of value series and strategy-versus-benchmark tables.

Every metric is a window pass partitioned by the series key followed by a
``groupBy`` on the same key, so the aggregate reuses the window's
partitioning and adds no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.schemas import PERIODS_PER_YEAR, RISK_FREE

METRICS = ["cumulative_return", "sharpe_ratio", "max_drawdown"]


def _w(key: Sequence[str]) -> Window:
    return Window.partitionBy(*key).orderBy("date")


def with_returns(series: DataFrame, key: Sequence[str], value: str = "value",
                 out: str = "ret") -> DataFrame:
    """Relative change of each value over the previous one; null on the first."""
    prev = F.lag(value).over(_w(key))
    return series.withColumn(out, F.try_divide(F.col(value) - prev, prev))


def with_drawdown(series: DataFrame, key: Sequence[str], value: str = "value",
                  out: str = "drawdown") -> DataFrame:
    """Fall from the running peak: ``(value - peak) / peak``, always <= 0."""
    cum = _w(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(value).over(cum)
    return series.withColumn(out, F.try_divide(F.col(value) - peak, peak))


def sharpe(ret: Column, periods: int = PERIODS_PER_YEAR, risk_free: float = RISK_FREE) -> Column:
    """Annualised Sharpe ratio with population std; 0 when the std is 0."""
    x = ret - F.lit(risk_free)
    std = F.stddev_pop(x)
    return F.when(std == 0, F.lit(0.0)).otherwise(F.lit(math.sqrt(periods)) * F.try_divide(F.avg(x), std))


def series_metrics(series: DataFrame, key: Sequence[str], value: str = "value",
                   prefix: str = "") -> DataFrame:
    """Cumulative return, Sharpe ratio and max drawdown per series.

    Also ``n_returns``, the number of returns behind the Sharpe ratio.
    """
    df = with_drawdown(with_returns(series, key, value, "_ret"), key, value, "_dd")
    return df.groupBy(*key).agg(
        (F.try_divide(F.max_by(value, "date"), F.min_by(value, "date")) - F.lit(1.0)).alias(f"{prefix}cumulative_return"),
        sharpe(F.col("_ret")).alias(f"{prefix}sharpe_ratio"),
        F.min("_dd").alias(f"{prefix}max_drawdown"),
        F.count("_ret").alias(f"{prefix}n_returns"),
    )


def paired_metrics(aligned: DataFrame, key: Sequence[str] = ("strategy_id",)) -> DataFrame:
    """Metrics of the strategy and benchmark series over their common dates.

    Input has ``value`` and ``bench_value`` per ``(key, date)``; one window
    pass computes both series' returns and drawdowns.
    """
    key = list(key)
    w = _w(key)
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = aligned
    for v, p in (("value", ""), ("bench_value", "bench_")):
        prev = F.lag(v).over(w)
        peak = F.max(v).over(cum)
        df = df.withColumns({f"_{p}ret": F.try_divide(F.col(v) - prev, prev),
                             f"_{p}dd": F.try_divide(F.col(v) - peak, peak)})
    aggs = []
    for v, p in (("value", ""), ("bench_value", "bench_")):
        aggs += [
            (F.try_divide(F.max_by(v, "date"), F.min_by(v, "date")) - F.lit(1.0)).alias(f"{p}cumulative_return"),
            sharpe(F.col(f"_{p}ret")).alias(f"{p}sharpe_ratio"),
            F.min(f"_{p}dd").alias(f"{p}max_drawdown"),
        ]
    return df.groupBy(*key).agg(*aggs)


def compare(paired: DataFrame, key: Sequence[str] = ("strategy_id",)) -> DataFrame:
    """One row per metric: strategy, benchmark, difference and a strict 'better'."""
    entries = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("strategy"),
                 F.col(f"bench_{m}").alias("benchmark"))
        for m in METRICS])
    out = paired.select(*key, F.inline(entries))
    return out.withColumns({
        "difference": F.col("strategy") - F.col("benchmark"),
        "better": F.coalesce(F.col("strategy") > F.col("benchmark"), F.lit(False)),
    })


def _signed(value: Column, fmt_pos: str, fmt_neg: str) -> Column:
    return F.when(value >= 0, F.format_string(fmt_pos, F.abs(value))).otherwise(
        F.format_string(fmt_neg, value))


def format_metric_table(rows: DataFrame) -> DataFrame:
    """Display text: percentages with two decimals, Sharpe with four.

    Differences carry an explicit sign, '+' for zero and positive values.
    """
    pct = F.col("metric") != "sharpe_ratio"

    def text(c: Column) -> Column:
        return F.when(pct, F.format_string("%.2f%%", c * 100)).otherwise(F.format_string("%.4f", c))

    d = F.col("difference")
    diff = F.when(pct, _signed(d * 100, "+%.2f%%", "%.2f%%")).otherwise(_signed(d, "+%.4f", "%.4f"))
    return rows.select("strategy_id", "metric",
                       text(F.col("strategy")).alias("strategy_text"),
                       text(F.col("benchmark")).alias("benchmark_text"),
                       diff.alias("difference_text"))


def excess_returns(aligned: DataFrame, key: Sequence[str] = ("strategy_id",)) -> DataFrame:
    """``key, date, excess``: the change of ``value`` over the date before less that of ``bench_value``."""
    both = with_returns(with_returns(aligned, key), key, "bench_value", "_bench")
    return both.select(*key, "date", (F.col("ret") - F.col("_bench")).alias("excess")).where("excess is not null")


def mean_confidence(excess: DataFrame, seed: int = 42, resamples: int = 10_000, level: float = 0.95) -> DataFrame:
    """Per strategy, the mean excess return and a confidence interval from resampled means.

    Each strategy draws ``resamples`` times as many returns as it has, with
    replacement; the interval leaves out equal shares of the lowest and highest
    means.  With 10,000 resamples a bound's share is off by 0.2 points at most
    in four of five cases, and hardly ever by 1.  A strategy has a return a
    day, so a group is small however many strategies there are.  The same
    returns and seed give the same bounds.
    """
    def resample(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = rows.sort_values("date")["excess"].to_numpy()
        chance = np.random.default_rng([seed, crc32(key[0].encode())])
        # A few thousand draws at a time keep memory small for long series too.
        step = max(1, 1_000_000 // len(values))
        means = np.concatenate([values[chance.integers(0, len(values), (min(step, resamples - i), len(values)))].mean(axis=1)
                                for i in range(0, resamples, step)])
        cut = int((1 - level) / 2 * resamples)
        # Rounding may carry a mean of equal values past them.
        lower, upper = np.clip(np.partition(means, (cut, resamples - 1 - cut))[[cut, resamples - 1 - cut]], values.min(), values.max())
        mean = min(max(values.mean(), values.min()), values.max())
        return pd.DataFrame({"strategy_id": [key[0]], "n": [len(values)], "mean_excess": [mean], "lower": [lower], "upper": [upper]})

    return excess.groupBy("strategy_id").applyInPandas(resample, "strategy_id string, n long, mean_excess double, lower double, upper double")
