"""The bar store: cleaning landed rows into one bar per symbol and day.

Landed rows repeat (copies and later revisions) and some carry a null
value.  A bar is the latest landed row of its ``(symbol, date)`` among those
without nulls; ties on ``fetched_at`` go to the larger ``seq``.

Choosing the survivor is a ``groupBy`` with ``max_by`` rather than a
``row_number`` window: the aggregate combines copies map-side before the
shuffle, so a key that landed millions of times never arrives whole in one
task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.schemas import BAR_CSV, BAR_VALUES
from candlewick.sources.tables import read_table

DateLike = str | dt.date | None


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order`` tuple."""
    winner = F.max_by(F.struct(*values), F.struct(*order))
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[f"_w.{v}" for v in values])


def no_null_values(cols: Sequence[str] = BAR_VALUES) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_bars(landed: DataFrame) -> DataFrame:
    """Bars from landed rows: nulls discarded, then the latest row per key."""
    rows = landed.select("seq", "symbol", "date", *BAR_VALUES, "fetched_at").where(no_null_values())
    return latest_per_key(rows, ["symbol", "date"], ["fetched_at", "seq"], BAR_VALUES)


def dedupe_keep_last(landed: DataFrame) -> DataFrame:
    """One landed row per ``(symbol, date)``: the last one, nulls and all."""
    rows = landed.select("seq", "symbol", "date", *BAR_VALUES, "fetched_at")
    return latest_per_key(rows, ["symbol", "date"], ["fetched_at", "seq"], ["seq", *BAR_VALUES]) \
        .select("seq", "symbol", "date", *BAR_VALUES)


def _as_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def filter_date_range(bars: DataFrame, start_date: DateLike = None,
                      end_date: DateLike = None) -> DataFrame:
    """Bars with ``start_date <= date <= end_date``; a missing bound keeps all."""
    start, end = _as_date(start_date), _as_date(end_date)
    if start is not None:
        bars = bars.where(F.col("date") >= F.lit(start))
    if end is not None:
        bars = bars.where(F.col("date") <= F.lit(end))
    return bars


def filter_symbols(bars: DataFrame, symbols: Sequence[str] | DataFrame | None) -> DataFrame:
    """Bars of the given symbols, compared exactly.

    ``symbols`` is a list (pushed into the scan as an ``IN`` filter) or a
    DataFrame with a ``symbol`` column (a semi join, for lists that live in
    a table).
    """
    if symbols is None:
        return bars
    if isinstance(symbols, DataFrame):
        return bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return bars.where(F.col("symbol").isin(list(symbols)))


def universe_symbols(universes: DataFrame) -> DataFrame:
    """The configured assets: every symbol that appears in some universe."""
    return universes.select("symbol").distinct()


def scan_bars_csv(spark: SparkSession, folder: str, symbols: Sequence[str] | None = None,
                  start_date: DateLike = None, end_date: DateLike = None) -> DataFrame:
    """Read ``<folder>/<SYMBOL>.csv`` files with a fixed schema.

    The symbol comes from each file's name.  ``symbols`` lists the files to
    read (a listed symbol without a file fails the read); by default every
    ``*.csv`` file of the folder is read.
    """
    if symbols is None:
        paths = [f"{folder.rstrip('/')}/*.csv"]
    else:
        paths = [f"{folder.rstrip('/')}/{s}.csv" for s in symbols]
    if not paths:
        return spark.createDataFrame([], "symbol string, date date, open double, high double, "
                                         "low double, close double, volume double")
    raw = (spark.read.schema(BAR_CSV).option("header", True).option("mode", "FAILFAST")
           .option("dateFormat", "yyyy-MM-dd").csv(paths))
    name = F.col("_metadata.file_name")
    bars = raw.select(F.regexp_extract(name, r"^(.*)\.csv$", 1).alias("symbol"), "date", *BAR_VALUES)
    return filter_date_range(bars, start_date, end_date)


def scan_bars_jdbc(spark: SparkSession, url: str, symbols: Sequence[str] | None = None,
                   start_date: DateLike = None, end_date: DateLike = None,
                   table: str = "ohlcv_daily", properties: dict | None = None,
                   upper_case_names: bool = False, partitions: int = 16) -> DataFrame:
    """Read bars from a relational table, bounds and symbols applied in the query.

    The rows are read by ``partitions`` tasks, each taking a range of dates
    between the first and the last that match.

    The symbol list and date bounds go into the SELECT sent to the database,
    so only matching rows travel.  An unknown symbol gives no rows.  Column
    names are quoted (``date``, ``open`` and ``close`` are reserved words in
    many databases); ``upper_case_names`` matches databases that fold
    unquoted names to upper case.
    """
    def ident(c: str) -> str:
        return '"' + (c.upper() if upper_case_names else c) + '"'

    cols = ", ".join(ident(c) for c in ["symbol", "date", *BAR_VALUES])
    where = []
    if symbols is not None:
        if not symbols:
            where.append("1 = 0")
        else:
            quoted = ", ".join("'" + s.replace("'", "''") + "'" for s in symbols)
            where.append(f"{ident('symbol')} IN ({quoted})")
    start, end = _as_date(start_date), _as_date(end_date)
    if start is not None:
        where.append(f"{ident('date')} >= CAST('{start.isoformat()}' AS DATE)")
    if end is not None:
        where.append(f"{ident('date')} <= CAST('{end.isoformat()}' AS DATE)")
    clause = (" WHERE " + " AND ".join(where)) if where else ""
    query = f"(SELECT {cols} FROM {table}{clause}) bars"
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    day = ident("date")
    ends = reader.option("dbtable", f"(SELECT MIN({day}) AS lo, MAX({day}) AS hi FROM {table}{clause}) ends").load().first()
    reader = reader.option("dbtable", query)
    if ends[0] is not None:
        reader = (reader.option("partitionColumn", day.strip('"')).option("numPartitions", partitions)
                  .option("lowerBound", str(ends[0])[:10]).option("upperBound", str(ends[1])[:10]))
    df = reader.load()
    return df.select(F.col("symbol").cast("string").alias("symbol"),
                     F.col("date").cast("date").alias("date"),
                     *[F.col(c).cast("double").alias(c) for c in BAR_VALUES])


def load_bars(spark: SparkSession, source: str, fmt: str = "parquet",
              start_date: DateLike = None, end_date: DateLike = None,
              symbols: Sequence[str] | DataFrame | None = None, **options) -> DataFrame:
    """Single entry point returning clean bars from any store.

    ``fmt``: ``parquet`` (a folder holding a landed ``price_bars`` table, or a
    path to one), ``csv`` (one file per symbol in the folder ``source``;
    ``symbols`` lists which) or ``jdbc`` (``source`` is the URL).  Date
    bounds are inclusive; symbols are matched exactly.
    """
    if fmt == "parquet":
        landed = (spark.read.parquet(source) if source.endswith(".parquet")
                  else read_table(spark, source, "price_bars"))
        bars = clean_bars(landed)
    elif fmt == "csv":
        if isinstance(symbols, DataFrame):
            raise ValueError("csv bars take a symbol list")
        return scan_bars_csv(spark, source, symbols, start_date, end_date)
    elif fmt == "jdbc":
        if isinstance(symbols, DataFrame):
            raise ValueError("jdbc bars need an explicit symbol list")
        return scan_bars_jdbc(spark, source, symbols, start_date, end_date, **options)
    else:
        raise ValueError(f"unknown bar store format: {fmt}")
    return filter_symbols(filter_date_range(bars, start_date, end_date), symbols)
