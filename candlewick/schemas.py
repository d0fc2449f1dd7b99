"""Table schemas, feature layout and the default parameters of every job."""

from __future__ import annotations

from pyspark.sql import types as T

BAR_VALUES = ["open", "high", "low", "close", "volume"]

# Bar table: one row per (symbol, date) once cleaned.
BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in BAR_VALUES],
])

# Stored bars as they landed, repeats and revisions included.
PRICE_BARS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in BAR_VALUES],
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

# One bar CSV file per symbol; the symbol is only in the file name.
BAR_CSV = T.StructType([
    T.StructField("date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in BAR_VALUES],
])

# Raw candle pages as fetched from an exchange.
EXCHANGE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("pair", T.StringType()),
    T.StructField("range_start", T.DateType()),
    T.StructField("range_end", T.DateType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TARGET_WEIGHTS = T.StructType([
    T.StructField("strategy_id", T.StringType()),
    T.StructField("universe_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

REWARD_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("step", T.LongType()),
    T.StructField("reward", T.DoubleType()),
    T.StructField("done", T.BooleanType()),
    T.StructField("logged_at", T.TimestampType()),
])

# The ten per-asset indicators, in the order they enter the feature vector.
INDICATORS = [
    "daily_return", "ma5_ratio", "ma20_ratio", "rsi", "volatility",
    "volume_change", "macd", "macd_signal", "bb_position", "momentum",
]

# The two cross-asset features that follow the 2 x 10 indicators.
CROSS_FEATURES = ["corr", "spread"]

# Wide column names of the 22-feature vector, in position order.
WIDE_FEATURES = ([f"a0_{x}" for x in INDICATORS] + [f"a1_{x}" for x in INDICATORS]
                 + CROSS_FEATURES)

CASH = "CASH"

# Defaults of the research jobs.
LOOKBACK = 20
INITIAL_BALANCE = 10_000.0
FEE = 0.001
TRAIN_RATIO = 0.8
TURNOVER_PENALTY = 3.0
EMA_RATE = 0.05
SHARPE_COEF = 0.5
RETURN_COEF = 10.0
VARIANCE_FLOOR = 1e-8
PERIODS_PER_YEAR = 252
RISK_FREE = 0.0
