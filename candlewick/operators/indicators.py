"""Per-asset technical indicators over each symbol's own bar calendar.

All windows count rows, not days: row ``n`` is the symbol's n-th bar in
date order, gaps unfilled.  Trailing frames must be full, as a rolling
window of N rows would require, so each is guarded with ``count = N``.

Every column is a built-in window expression over one partitioning
(``symbol``), so one shuffle serves all ten indicators.  A symbol holds at
most one bar per calendar day, which bounds the rows any window partition
can hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.ewm import adjusted_mean, adjusted_mean_sql, decayed_sums, span_decay
from candlewick.schemas import BAR_VALUES, INDICATORS

RSI_PERIOD = 14
MA_SHORT, MA_LONG = 5, 20
VOL_WINDOW = 20
BAND_WINDOW, BAND_WIDTH = 20, 2.0
MOMENTUM_LAG = 10
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9

ROW = "_row"


def _by(key: str = "symbol") -> Window:
    return Window.partitionBy(key).orderBy("date")


def _trailing(n: int, key: str = "symbol") -> Window:
    return _by(key).rowsBetween(-(n - 1), 0)


def _full_mean(col: str, n: int, key: str = "symbol") -> Column:
    w = _trailing(n, key)
    return F.when(F.count(col).over(w) == n, F.avg(col).over(w))


def _full_std(col: str | Column, n: int, key: str = "symbol") -> Column:
    w = _trailing(n, key)
    return F.when(F.count(col).over(w) == n, F.stddev_samp(col).over(w))


def relative_change(cur: Column, prev: Column) -> Column:
    """``cur / prev - 1``; null where ``prev`` is null or zero."""
    return F.try_divide(cur, prev) - F.lit(1.0)


def with_row_numbers(bars: DataFrame, key: str = "symbol") -> DataFrame:
    return bars.withColumn(ROW, F.row_number().over(_by(key)) - 1)


def daily_return_col(key: str = "symbol") -> Column:
    return relative_change(F.col("close"), F.lag("close").over(_by(key)))


def ma_ratio_col(n: int, key: str = "symbol") -> Column:
    return F.try_divide(_full_mean("close", n, key), F.col("close")) - F.lit(1.0)


def volume_change_col(key: str = "symbol") -> Column:
    """Relative volume change; +inf after a zero volume, null for 0 after 0."""
    prev = F.lag("volume").over(_by(key))
    vol = F.col("volume")
    return (F.when(prev.isNull(), F.lit(None).cast("double"))
             .when(prev == 0, F.when(vol > 0, F.lit(float("inf"))))
             .otherwise(vol / prev - F.lit(1.0)))


def momentum_col(key: str = "symbol") -> Column:
    return relative_change(F.col("close"), F.lag("close", MOMENTUM_LAG).over(_by(key)))


def bb_position_col(key: str = "symbol") -> Column:
    m = _full_mean("close", BAND_WINDOW, key)
    s = _full_std("close", BAND_WINDOW, key)
    lower = m - F.lit(BAND_WIDTH) * s
    upper = m + F.lit(BAND_WIDTH) * s
    return F.when(s > 0, (F.col("close") - lower) / (upper - lower))


def add_daily_return(bars: DataFrame, key: str = "symbol") -> DataFrame:
    return bars.withColumn("daily_return", daily_return_col(key))


def add_volatility(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """Sample std of the last 20 daily returns; null unless all 20 exist."""
    df = add_daily_return(bars, key).withColumnRenamed("daily_return", "_ret")
    return df.withColumn("volatility", _full_std("_ret", VOL_WINDOW, key)).drop("_ret")


def add_macd(bars: DataFrame, key: str = "symbol", signal: bool = True) -> DataFrame:
    """Close-normalised MACD line and, optionally, its 9-bar signal line.

    The signal is the exponential mean of the *unscaled* line, divided by
    the close afterwards.
    """
    fast, slow, sig = span_decay(MACD_FAST), span_decay(MACD_SLOW), span_decay(MACD_SIGNAL)
    df = with_row_numbers(bars, key)
    df = decayed_sums(df, [("close", "_s_fast", fast), ("close", "_s_slow", slow)], [key], ROW)
    row = F.col(ROW)
    line = adjusted_mean(F.col("_s_fast"), row, fast) - adjusted_mean(F.col("_s_slow"), row, slow)
    df = df.withColumn("_line", line).withColumn("macd", F.try_divide(F.col("_line"), F.col("close")))
    if signal:
        df = decayed_sums(df, [("_line", "_s_sig", sig)], [key], ROW)
        df = df.withColumn("macd_signal",
                           F.try_divide(adjusted_mean(F.col("_s_sig"), row, sig), F.col("close")))
        df = df.drop("_s_sig")
    return df.drop(ROW, "_s_fast", "_s_slow", "_line")


def add_rsi(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """RSI on a 0-1 scale: ``G / (G + L)`` of 14-bar exponential means.

    Row 0 counts as a zero gain and a zero loss; values start at row 13.
    ``G`` and ``L`` share their normaliser, so the ratio of decayed sums is
    the ratio of the means.
    """
    d = 1.0 - 1.0 / RSI_PERIOD
    df = with_row_numbers(bars, key)
    change = F.coalesce(F.col("close") - F.lag("close").over(_by(key)), F.lit(0.0))
    df = df.withColumn("_chg", change)
    df = df.withColumns({"_gain": F.greatest(F.col("_chg"), F.lit(0.0)),
                         "_loss": F.greatest(-F.col("_chg"), F.lit(0.0))})
    df = decayed_sums(df, [("_gain", "_sg", d), ("_loss", "_sl", d)], [key], ROW)
    total = F.col("_sg") + F.col("_sl")
    df = df.withColumn("rsi", F.when((F.col(ROW) >= RSI_PERIOD - 1) & (total > 0),
                                     F.col("_sg") / total))
    return df.drop(ROW, "_chg", "_gain", "_loss", "_sg", "_sl")


def indicator_columns(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """Bars with all ten indicators, undefined values left null.

    Expressions are written as SQL text so a plan of some forty window
    expressions is built with a handful of calls into the JVM.
    """
    d_rsi = 1.0 - 1.0 / RSI_PERIOD
    fast, slow, sig = span_decay(MACD_FAST), span_decay(MACD_SLOW), span_decay(MACD_SIGNAL)
    w = f"PARTITION BY {key} ORDER BY date"

    def frame(n: int) -> str:
        return f"({w} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"

    # Each window value is a column of its own: Spark evaluates a window
    # expression anew wherever it is written.
    df = bars.withColumns({k: F.expr(v) for k, v in {
        ROW: f"row_number() OVER ({w}) - 1",
        "_prev": f"lag(close) OVER ({w})",
        "_prev_lag": f"lag(close, {MOMENTUM_LAG}) OVER ({w})",
        "_prev_vol": f"lag(volume) OVER ({w})",
        "_short": f"avg(close) OVER {frame(MA_SHORT)}",
        "_long": f"avg(close) OVER {frame(MA_LONG)}",
        "_mid": f"avg(close) OVER {frame(BAND_WINDOW)}",
        "_std": f"stddev_samp(close) OVER {frame(BAND_WINDOW)}",
    }.items()})
    # Clean bars hold no nulls, so a frame of n closes is full from row n-1:
    # the row index guards it without a separate count window.  Daily
    # returns can be null mid-series (after a zero close) and keep a count.
    lower, upper = f"(_mid - {BAND_WIDTH}D * _std)", f"(_mid + {BAND_WIDTH}D * _std)"
    df = df.withColumns({k: F.expr(v) for k, v in {
        "daily_return": "try_divide(close, _prev) - 1D",
        "_chg": "coalesce(close - _prev, 0D)",
        "ma5_ratio": f"CASE WHEN {ROW} >= {MA_SHORT - 1} THEN try_divide(_short, close) - 1D END",
        "ma20_ratio": f"CASE WHEN {ROW} >= {MA_LONG - 1} THEN try_divide(_long, close) - 1D END",
        "volume_change": ("CASE WHEN _prev_vol IS NULL THEN CAST(NULL AS DOUBLE) "
                          "WHEN _prev_vol = 0 THEN CASE WHEN volume > 0 THEN double('inf') END "
                          "ELSE volume / _prev_vol - 1D END"),
        "bb_position": (f"CASE WHEN {ROW} >= {BAND_WINDOW - 1} AND _std > 0 "
                        f"THEN (close - {lower}) / ({upper} - {lower}) END"),
        "momentum": "try_divide(close, _prev_lag) - 1D",
    }.items()}).drop("_prev", "_prev_lag", "_prev_vol", "_short", "_long", "_mid", "_std")
    df = df.withColumns({"_gain": F.expr("greatest(_chg, 0D)"), "_loss": F.expr("greatest(-_chg, 0D)"),
                         "volatility": F.expr(
                             f"CASE WHEN count(daily_return) OVER {frame(VOL_WINDOW)} = {VOL_WINDOW} "
                             f"THEN stddev_samp(daily_return) OVER {frame(VOL_WINDOW)} END")})
    df = decayed_sums(df, [("_gain", "_sg", d_rsi), ("_loss", "_sl", d_rsi),
                           ("close", "_s_fast", fast), ("close", "_s_slow", slow)], [key], ROW)
    line = (f"{adjusted_mean_sql('_s_fast', ROW, fast)} - {adjusted_mean_sql('_s_slow', ROW, slow)}")
    df = df.withColumns({
        "rsi": F.expr(f"CASE WHEN {ROW} >= {RSI_PERIOD - 1} AND _sg + _sl > 0 "
                      f"THEN _sg / (_sg + _sl) END"),
        "_line": F.expr(line),
    })
    df = decayed_sums(df, [("_line", "_s_sig", sig)], [key], ROW)
    df = df.withColumns({
        "macd": F.expr("try_divide(_line, close)"),
        "macd_signal": F.expr(f"try_divide({adjusted_mean_sql('_s_sig', ROW, sig)}, close)"),
    })
    return df.select(key, "date", *BAR_VALUES, *INDICATORS)


def undefined_count() -> Column:
    return F.expr(" + ".join(f"CAST({c} IS NULL AS INT)" for c in INDICATORS))


def indicators(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """Bars where all ten indicators are defined; infinite values are kept."""
    return indicator_columns(bars, key).where(undefined_count() == 0)


def warmup_rows(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """Bars the indicator step drops, with how many indicators are undefined."""
    df = indicator_columns(bars, key).withColumn("n_undefined", undefined_count())
    return df.where(F.col("n_undefined") > 0).select(key, "date", "n_undefined")
