"""Paging rules of the exchange page reader, against an archive of made-up pages."""

from __future__ import annotations

import datetime as dt
import json
import pathlib
import tempfile

import pandas as pd
import pytest

from candlewick.sources import exchange

DAY = 86_400_000


def kline(day: dt.date) -> list:
    ms = (day - dt.date(1970, 1, 1)).days * DAY
    return [ms, "1.0", "2.0", "0.5", "1.5", "10.0", ms + DAY - 1, "0", 1]


class CutOff:
    """Answers made up for this test: the first ``cut`` bodies end in the middle, as after a lost connection."""

    def __init__(self, cut: str):
        self.cut = int(cut)

    def __call__(self, name: str, pair: str, cursor: str, limit: int, end: dt.date) -> tuple[int, str]:
        first = dt.date(1970, 1, 1) + dt.timedelta(days=int(cursor) // DAY)
        body = json.dumps([kline(first + dt.timedelta(days=i)) for i in range(2) if first + dt.timedelta(days=i) <= end])
        self.cut -= 1
        return 200, body[:-9] if self.cut >= 0 else body


def read_cut_off(cut: int) -> list[tuple]:
    options = {"exchange": "binance", "pairs": "AUSDT", "start": "2024-01-01", "end": "2024-01-06", "pause_seconds": "0", "retries": "2",
               "transport": f"{__name__}:CutOff", "transport.cut": str(cut)}
    reader = exchange.ExchangePagesReader(options)
    return [row for part in reader.partitions() for row in reader.read(part)]


def test_an_unreadable_page_is_requested_again():
    whole, again = read_cut_off(0), read_cut_off(2)
    assert len(again) == len(whole) + 2 and [r[-1] for r in again[2:]] == [r[-1] for r in whole]
    assert sum(len(json.loads(r[-1])) for r in whole) == 6
    with pytest.raises(RuntimeError, match="unreadable page, 3 times"):
        read_cut_off(3)


def test_an_archive_opens_only_the_files_of_the_pair_asked_for(spark):
    """Pages made up for this test; the other pair's file is cut off, so that reading it would fail."""
    end, path = dt.date(2024, 1, 5), tempfile.mkdtemp(prefix="archive-", dir=spark.conf.get("spark.checkpoint.dir"))
    rows = [("binance", pair, end, "0", 200, f'["{pair}"]') for pair in ("AUSDT", "B/%USDT")]
    exchange.write_archive(spark.createDataFrame(rows, "exchange string, pair string, range_end date, cursor string, status int, body string"), path)
    for file in (pathlib.Path(path) / exchange.pair_folder("binance", "AUSDT")).glob("*.parquet"):
        file.write_bytes(b"cut off")
    answer = exchange.ArchiveTransport(path)
    assert answer("binance", "B/%USDT", "0", 1000, end) == (200, '["B/%USDT"]')
    assert answer("binance", "CUSDT", "0", 1000, end) == (200, "[]")
