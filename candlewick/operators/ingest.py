"""Merging fetched candles into the bar stores.

Stored keys and incoming candles meet in one key join or one keyed
aggregate per run; nothing is looped per symbol on the driver.  Two
conflict rules exist: an *upsert* lets the incoming row win, an *append*
keeps the stored row and adds only new keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.schemas import BAR_VALUES
from candlewick.sources import pages as pg
from candlewick.sources.bars import latest_per_key


def stored_keys(landed: DataFrame) -> DataFrame:
    """Every ``(symbol, date)`` with any landed row, nulls included."""
    return landed.select("symbol", "date").distinct()


def incoming_bars(pages: DataFrame, symbol_map: DataFrame, exchange: str) -> DataFrame:
    """Decoded candles of one exchange mapped to symbols, one per ``(symbol, date)``.

    Keeps ``fetched_at`` and ``page_id`` of the winning page for later
    precedence decisions.
    """
    candles = pg.binance_candles(pages) if exchange == "binance" else pg.upbit_candles(pages)
    mapped = pg.map_pairs(candles, symbol_map, exchange)
    return pg.latest_candles(mapped, ["symbol", "date"])


def new_bars(incoming: DataFrame, landed: DataFrame) -> DataFrame:
    """Incoming rows whose ``(symbol, date)`` is not stored yet."""
    return incoming.join(stored_keys(landed), ["symbol", "date"], "left_anti")


def union_bars(landed: DataFrame, pages: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Stored rows and every decoded binance candle, with a precedence column.

    ``source`` is 'stored' (``rank`` = landing sequence) or 'incoming'
    (``rank`` = page id).  Nothing is dropped or merged.
    """
    stored = landed.select(F.lit("stored").alias("source"), F.col("seq").alias("rank"),
                           "symbol", "date", *BAR_VALUES)
    candles = pg.map_pairs(pg.binance_candles(pages), symbol_map, "binance")
    incoming = candles.select(F.lit("incoming").alias("source"), F.col("page_id").alias("rank"),
                              "symbol", "date", *BAR_VALUES)
    return stored.unionByName(incoming)


def merge_incoming_wins(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: one row per key of either side; the incoming values win."""
    both = (stored.select("symbol", "date", *BAR_VALUES, F.lit(0).alias("_p"))
            .unionByName(incoming.select("symbol", "date", *BAR_VALUES, F.lit(1).alias("_p"))))
    return latest_per_key(both, ["symbol", "date"], ["_p"], BAR_VALUES)


def ingest_counts(incoming: DataFrame, landed: DataFrame) -> DataFrame:
    """Per exchange and symbol: candles fetched and keys newly stored.

    ``incoming`` has an ``exchange`` column; only the 'binance' store starts
    from the landed rows, so every other exchange's candles are all new.
    """
    keys = stored_keys(landed).withColumn("_stored", F.lit(True))
    tagged = incoming.join(keys, ["symbol", "date"], "left")
    is_new = ~((F.col("exchange") == "binance") & F.coalesce(F.col("_stored"), F.lit(False)))
    return tagged.groupBy("exchange", "symbol").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.sum(is_new.cast("bigint")).alias("stored_new"))


def reconcile(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys present on both sides whose values differ, with how many differ."""
    f = fetched.select("symbol", "date", *[F.col(c).alias(f"f_{c}") for c in BAR_VALUES])
    s = stored.select("symbol", "date", *[F.col(c).alias(f"s_{c}") for c in BAR_VALUES])
    j = f.join(s, ["symbol", "date"])
    n = sum(((F.col(f"f_{c}") != F.col(f"s_{c}")).cast("int") for c in BAR_VALUES), F.lit(0))
    j = j.withColumn("fields_differ", n).where(F.col("fields_differ") > 0)
    return j.select("symbol", "date", F.col("s_close").alias("stored_close"),
                    F.col("f_close").alias("fetched_close"),
                    (F.try_divide(F.col("f_close"), F.col("s_close")) - 1).alias("close_rel_diff"),
                    "fields_differ")
