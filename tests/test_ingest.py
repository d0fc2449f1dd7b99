"""Page decoding, the two conflict rules of the bar store, and idempotent reruns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from candlewick.operators import ingest as ig
from candlewick.schemas import EXCHANGE_PAGES

# Made-up pages for the test: both decode to the same candle.
BINANCE = '[[1672531200000, "1.5", "2", "1", "1.75", "10", 1672617599999, "0", 3]]'
UPBIT = ('[{"candle_date_time_kst": "2023-01-01T09:00:00", "opening_price": 1.5, "high_price": 2, '
         '"low_price": 1, "trade_price": 1.75, "candle_acc_trade_volume": 10}]')
START = dt.date(2023, 1, 1)
TS = dt.datetime(2023, 1, 2)


def page(pid, exchange, pair, body, status=200, start=START, fetched=TS, page_no=0, fetch=1):
    return (pid, fetch, exchange, pair, start, start, page_no, fetched, status, body)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, EXCHANGE_PAGES)


def _bars(spark, rows):
    return spark.createDataFrame(
        [("A", dt.date(2023, 1, d), c, c, c, c, 1.0) for d, c in rows],
        "symbol string, date date, open double, high double, low double, close double, volume double")


def test_ingest_counts_never_exceed_fetched(spark, sf001):
    from candlewick.plans import queries as q
    counts = q.ingest_counts(spark, sf001)
    assert counts.where(F.col("stored_new") > F.col("fetched")).count() == 0
    assert counts.where(F.col("stored_new") < 0).count() == 0
    up = counts.where(F.col("exchange") == "upbit").collect()
    assert all(r["stored_new"] == r["fetched"] for r in up)


def test_new_bars_are_the_incoming_keys_not_stored(spark, sf001):
    from candlewick.plans import queries as q
    new = q.new_bars(spark, sf001)
    landed = q.landed_bars(spark, sf001).select("symbol", "date")
    assert new.join(landed, ["symbol", "date"]).count() == 0
    incoming = ig.incoming_bars(q.exchange_pages(spark, sf001), q.symbol_map(spark, sf001), "binance")
    assert new.count() == incoming.join(landed.distinct(), ["symbol", "date"], "left_anti").count()
