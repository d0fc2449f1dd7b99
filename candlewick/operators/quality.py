"""Data quality reports over the bar store and the published weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.schemas import BAR_VALUES, CASH
from candlewick.sources.bars import no_null_values

MAX_SYMBOL_CHARS = 10
LATE_SECONDS = 48 * 3600
SUM_TOLERANCE = 1e-6
# Float slack so a sum exactly 1e-6 from one in decimals is not judged by rounding.
FLOAT_SLACK = 1e-12


def _has_null(cols) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def bar_quality_report(landed: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol: landing counts, repeats, revisions, nulls, late rows, gaps.

    ``late_rows`` landed more than 48 hours after 00:00 UTC of their date;
    ``missing_days`` are calendar days between the first and last date
    without any row; ``zero_volume_days`` count clean bars with volume 0.
    """
    late = (F.unix_micros("fetched_at")
            > (F.unix_date("date").cast("bigint") * 86400 + F.lit(LATE_SECONDS)) * 1_000_000)
    base = landed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_distinct("date").alias("days"),
        F.sum(_has_null(BAR_VALUES).cast("bigint")).alias("null_rows"),
        F.sum(late.cast("bigint")).alias("late_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    revised = (landed.where(no_null_values())
               .groupBy("symbol", "date").agg(F.count_distinct(F.struct(*BAR_VALUES)).alias("_v"))
               .groupBy("symbol").agg(F.sum((F.col("_v") > 1).cast("bigint")).alias("revised_days")))
    zero = bars.groupBy("symbol").agg(F.sum((F.col("volume") == 0).cast("bigint")).alias("zero_volume_days"))
    out = base.join(revised, "symbol", "left").join(zero, "symbol", "left")
    return out.select(
        "symbol", "landed", "days", "null_rows",
        F.coalesce("revised_days", F.lit(0)).cast("bigint").alias("revised_days"),
        "late_rows", "first_date", "last_date",
        (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("bigint").alias("missing_days"),
        F.coalesce("zero_volume_days", F.lit(0)).cast("bigint").alias("zero_volume_days"),
        (F.char_length("symbol") > MAX_SYMBOL_CHARS).alias("too_long"))


def bar_violations(landed: DataFrame) -> DataFrame:
    """One row per landed row and constraint it breaks.

    'null_value' (a null key or value), 'symbol_too_long' (over 10
    characters) and 'duplicate_key' (its key occurs on more than one row).
    Duplicate keys are found with an aggregate joined back on the key, so a
    key landed many times is combined map-side and its rows are spread by
    the skew-aware join, never gathered by one window task.
    """
    rows = landed.select("seq", "symbol", "date", *BAR_VALUES)
    nulls = rows.where(_has_null(["symbol", "date", *BAR_VALUES])).select(
        "seq", "symbol", "date", F.lit("null_value").alias("rule"))
    longs = rows.where(F.char_length("symbol") > MAX_SYMBOL_CHARS).select(
        "seq", "symbol", "date", F.lit("symbol_too_long").alias("rule"))
    dup_keys = rows.groupBy("symbol", "date").count().where(F.col("count") > 1).drop("count")
    dups = rows.join(dup_keys, ["symbol", "date"], "left_semi").select(
        "seq", "symbol", "date", F.lit("duplicate_key").alias("rule"))
    return nulls.unionByName(longs).unionByName(dups)


def validate_weights(weights: DataFrame, legs: DataFrame) -> DataFrame:
    """Per strategy and published date: legs present, nulls, foreign symbols, sum.

    Legs are the universe's two symbols and CASH; identical repeated rows
    count once.  Hardly any rows share a key, so they move to their day first:
    combining them before would hold all of a task's input in memory.  Symbols
    are then counted in two steps, one row a symbol and one a day.
    """
    rows = weights.repartition("strategy_id", "date")
    tagged = rows.join(legs, "universe_id", "left")
    s = F.col("symbol")
    is_leg = (s == F.col("sym0")) | (s == F.col("sym1")) | (s == F.lit(CASH))
    is_leg = F.coalesce(is_leg, F.lit(False))
    w = F.col("weight")
    symbols = tagged.groupBy("strategy_id", "date", "symbol").agg(
        F.max(is_leg.cast("int")).alias("_leg"),
        F.max((is_leg & w.isNull()).cast("int")).alias("_null"),
        F.max((~is_leg & s.isNotNull()).cast("int")).alias("_foreign"),
        F.max(F.when(s == F.col("sym0"), w)).alias("_w0"),
        F.max(F.when(s == F.col("sym1"), w)).alias("_w1"),
        F.max(F.when(s == F.lit(CASH), w)).alias("_wc"),
        F.min(F.when(is_leg, w)).alias("_min"))
    out = symbols.groupBy("strategy_id", "date").agg(
        F.sum("_leg").cast("int").alias("n_legs"),
        F.sum("_null").cast("int").alias("null_legs"),
        F.sum("_foreign").cast("int").alias("foreign"),
        *[F.max(c).alias(c) for c in ("_w0", "_w1", "_wc")],
        F.coalesce(F.min("_min"), F.lit(0.0)).alias("_min"))
    # Summed in leg order, so the result does not depend on row order.
    total = (F.coalesce("_w0", F.lit(0.0)) + F.coalesce("_w1", F.lit(0.0))
             + F.coalesce("_wc", F.lit(0.0)))
    out = out.withColumn("weight_sum", total)
    valid = ((F.col("n_legs") == 3) & (F.col("null_legs") == 0) & (F.col("foreign") == 0)
             & (F.col("_min") >= 0)
             & (F.abs(F.col("weight_sum") - 1) <= SUM_TOLERANCE + FLOAT_SLACK))
    return (out.withColumn("valid", valid)
            .select("strategy_id", "date", "n_legs", "null_legs", "foreign", "weight_sum", "valid"))


def universe_coverage(universes: DataFrame, split_rows: DataFrame, weights: DataFrame,
                      holdings: DataFrame, lookback: int = 20) -> DataFrame:
    """Per universe: feature period, split sizes, decision steps, strategies, accounts."""
    ids = universes.select("universe_id").distinct()
    feats = split_rows.groupBy("universe_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum((F.col("split") == "train").cast("bigint")).alias("n_train"),
        F.sum((F.col("split") == "test").cast("bigint")).alias("n_test"))
    strategies = weights.groupBy("universe_id").agg(F.count_distinct("strategy_id").alias("strategies"))
    accounts = holdings.groupBy("universe_id").agg(F.count_distinct("account_id").alias("accounts"))
    out = ids.join(feats, "universe_id", "left").join(strategies, "universe_id", "left") \
             .join(accounts, "universe_id", "left")
    n_train = F.coalesce("n_train", F.lit(0)).cast("bigint")
    n_test = F.coalesce("n_test", F.lit(0)).cast("bigint")
    return out.select(
        "universe_id", "first_date", "last_date", n_train.alias("n_train"), n_test.alias("n_test"),
        F.greatest(F.lit(0), n_test - F.lit(lookback + 1)).cast("bigint").alias("test_steps"),
        F.coalesce("strategies", F.lit(0)).cast("bigint").alias("strategies"),
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"))
