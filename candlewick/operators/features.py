"""Universe features: two assets aligned on common dates, 22 values per date.

A universe is an ordered pair of symbols (positions 0 and 1).  Indicators
are computed per symbol on its own calendar first; only then are the two
aligned on the dates both have, so alignment never changes an indicator.

Layout: the work table is wide, one row per ``(universe_id, date)`` with
``a0_<indicator>``, ``a1_<indicator>``, ``corr`` and ``spread``.  Rows are
hash-partitioned by ``universe_id`` once; alignment, the correlation
window, the split and the lookback windows all reuse that partitioning.  A
universe holds at most one row per calendar day, which bounds any one
partition group.  The long ``(universe_id, date, position, feature, value)``
form is produced only for output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.indicators import indicators
from candlewick.schemas import CROSS_FEATURES, INDICATORS, TRAIN_RATIO, WIDE_FEATURES

CORR_WINDOW = 20


def universe_legs(universes: DataFrame) -> DataFrame:
    """One row per universe: ``sym0`` and ``sym1``, its position-0 and -1 symbols."""
    return (universes.groupBy("universe_id")
            .agg(F.max(F.when(F.col("position") == 0, F.col("symbol"))).alias("sym0"),
                 F.max(F.when(F.col("position") == 1, F.col("symbol"))).alias("sym1")))


def _by_universe(*extra: str) -> Window:
    return Window.partitionBy("universe_id", *extra).orderBy("date")


def align_indicators(ind: DataFrame, universes: DataFrame) -> DataFrame:
    """Wide rows on dates where both universe symbols have an indicator row.

    Adds ``row_index``, the 0-based rank among the universe's aligned dates,
    and keeps each leg's close as ``a0_close`` / ``a1_close``.
    """
    legs = universes.select("universe_id", "symbol", "position").dropDuplicates(["universe_id", "position"])
    cols = ["close", *INDICATORS]
    tagged = (ind.select("symbol", "date", *cols)
              .join(legs, "symbol")
              .repartition("universe_id"))
    picks = [F.expr(f"max(CASE WHEN position = {p} THEN {c} END) AS a{p}_{c}")
             for p in (0, 1) for c in cols]
    wide = (tagged.groupBy("universe_id", "date")
            .agg(F.count(F.lit(1)).alias("_legs"), *picks)
            .where(F.col("_legs") == 2).drop("_legs"))
    return wide.withColumn("row_index", F.row_number().over(_by_universe()) - 1)


def add_cross_features(aligned: DataFrame) -> DataFrame:
    """Rolling 20-row correlation and spread of the two legs' daily returns."""
    frame = _by_universe().rowsBetween(-(CORR_WINDOW - 1), 0)
    x, y = "a0_daily_return", "a1_daily_return"
    # Columns of their own, as the deviations are used twice and would be computed twice.
    rows = aligned.withColumns({
        "_s0": F.stddev_samp(x).over(frame),
        "_s1": F.stddev_samp(y).over(frame),
        "_cov": F.covar_samp(x, y).over(frame),
        "_full": F.count(F.col(x) + F.col(y)).over(frame) == CORR_WINDOW,
    })
    s0, s1 = F.col("_s0"), F.col("_s1")
    corr = F.when(F.col("_full") & (s0 > 0) & (s1 > 0), F.try_divide("_cov", s0 * s1))
    return rows.withColumns({"corr": corr, "spread": F.col(x) - F.col(y)}).drop("_s0", "_s1", "_cov", "_full")


def _finite_sql(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}) AND abs({col}) != double('inf'))"


def finite(col: str) -> Column:
    return F.expr(_finite_sql(col))


def all_finite(cols=WIDE_FEATURES) -> Column:
    """True when every column is non-null and finite (one SQL expression)."""
    return F.expr(" AND ".join(_finite_sql(c) for c in cols))


def raw_feature_rows(bars: DataFrame, universes: DataFrame) -> DataFrame:
    """Raw 22-value rows on feature dates, with both closes and the symbols.

    Columns: ``universe_id, date, row_index`` (aligned rank), ``sym0, sym1,
    a0_close, a1_close``, the 22 features and ``fidx``, the 0-based rank
    among the universe's feature dates.
    """
    aligned = add_cross_features(align_indicators(indicators(bars), universes))
    rows = aligned.where(all_finite())
    rows = rows.join(universe_legs(universes), "universe_id")
    rows = rows.withColumn("fidx", F.row_number().over(_by_universe()) - 1)
    return rows.select("universe_id", "date", "row_index", "fidx", "sym0", "sym1",
                       "a0_close", "a1_close", *WIDE_FEATURES)


def feature_names_sql() -> list[str]:
    """SQL for the 22 feature names of a row: ``SYMBOL_indicator``, then corr, spread."""
    return ([f"concat(sym0, '_{x}')" for x in INDICATORS]
            + [f"concat(sym1, '_{x}')" for x in INDICATORS]
            + [f"'{x}'" for x in CROSS_FEATURES])


def wide_stats(rows: DataFrame) -> DataFrame:
    """Per universe, mean and sample std of each of the 22 features (one row)."""
    aggs = []
    for c in WIDE_FEATURES:
        aggs += [F.expr(f"avg({c}) AS mean_{c}"), F.expr(f"stddev_samp({c}) AS std_{c}")]
    return rows.groupBy("universe_id", "sym0", "sym1").agg(*aggs)


def feature_stats(rows: DataFrame) -> DataFrame:
    """Long statistics: ``universe_id, feature, position, mean, std``."""
    stats = wide_stats(rows)
    entries = F.expr("array(" + ", ".join(
        f"named_struct('feature', {name}, 'position', {i}, 'mean', mean_{c}, 'std', std_{c})"
        for i, (c, name) in enumerate(zip(WIDE_FEATURES, feature_names_sql()))) + ")")
    return stats.select("universe_id", F.inline(entries))


def zscore(rows: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Standardise the 22 features with full-sample statistics.

    ``(x - mean) / std`` where ``std > 0``; a feature whose std is zero or
    undefined is left unchanged.  ``stats`` defaults to statistics fitted on
    ``rows`` themselves; pass a one-row-per-universe table from
    :func:`wide_stats` to apply statistics fitted elsewhere.
    """
    stats = wide_stats(rows) if stats is None else stats
    joined = rows.join(stats.drop("sym0", "sym1"), "universe_id")
    keep = [c for c in rows.columns if c not in WIDE_FEATURES]
    scaled = [F.expr(f"CASE WHEN std_{c} > 0 THEN ({c} - mean_{c}) / std_{c} ELSE {c} END AS {c}")
              for c in WIDE_FEATURES]
    return joined.select(*keep, *scaled).select(*rows.columns)


def normalized_feature_rows(bars: DataFrame, universes: DataFrame) -> DataFrame:
    """Feature rows with the 22 values standardised; same columns as the raw rows."""
    return zscore(raw_feature_rows(bars, universes))


def to_long(rows: DataFrame) -> DataFrame:
    """Long form ``universe_id, date, position, feature, value``."""
    # Each generated row carries only its own name, not the row's 22 names.
    entries = F.expr("array(" + ", ".join(
        f"named_struct('position', {i}, 'feature', {name}, 'value', {c})"
        for i, (c, name) in enumerate(zip(WIDE_FEATURES, feature_names_sql()))) + ")")
    return rows.select("universe_id", "date", F.inline(entries))


def with_split(rows: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Label feature rows 'train' (the first ``floor(n * ratio)``) or 'test'.

    Adds ``n`` (feature dates of the universe), ``split`` and ``k``, the
    0-based position of the date within its split.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy("universe_id"))
    rows = rows.withColumn("n", n)
    cut = F.floor(F.col("n").cast("double") * F.lit(float(ratio)))
    rows = rows.withColumn("split", F.when(F.col("fidx") < cut, F.lit("train")).otherwise(F.lit("test")))
    return rows.withColumn("k", F.row_number().over(_by_universe("split")) - 1)


def price_rows(raw: DataFrame) -> DataFrame:
    """Closes and split labels on feature dates: all that ledgers and benchmarks read."""
    return with_split(raw.select("universe_id", "date", "fidx", "sym0", "sym1", "a0_close", "a1_close"))


def newest_zscores(raw: DataFrame, count: int) -> DataFrame:
    """The newest ``count`` rows of each universe, standardised by the statistics of all its rows."""
    place = F.row_number().over(Window.partitionBy("universe_id").orderBy(F.col("date").desc()))
    newest = raw.withColumn("_place", place).where(F.col("_place") <= count).drop("_place")
    return zscore(newest, wide_stats(raw))


def feature_array(cols=WIDE_FEATURES) -> Column:
    return F.expr("array(" + ", ".join(cols) + ")")
