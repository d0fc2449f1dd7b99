"""Paging readers for the exchanges' daily candle endpoints (Python DataSource).

``spark.read.format("exchange_pages")`` emits raw pages, one row per
request, with the same columns as the stored ``exchange_pages`` table.
Work is split into one input partition per pair and date slice, so many
pairs page in parallel on the executors while each slice pages
sequentially, as its cursor depends on the previous page:

* ``binance`` pages forward from the slice start, up to 1,000 candles per
  request; the next cursor is the last open time + 1 day; an empty page
  ends the slice;
* ``upbit`` pages backward from the slice end + 1 day, up to 200 candles
  per request; the next cursor is the oldest candle's date; an empty page,
  or reaching the slice start, ends the slice.

A failed request is emitted with its status and ends its slice.  Requests
go through a *transport*, ``(exchange, pair, cursor, limit, end) ->
(status, body)``, named by the ``transport`` option as ``module:attribute``.  The
default speaks HTTP to the public endpoints; :class:`ArchiveTransport`
serves pages recorded earlier, for replays and offline runs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import importlib
import json
import time
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

DAY_MS = 86_400_000
PAGE_SIZE = {"binance": 1000, "upbit": 200}
SCHEMA = ("page_id long, fetch_id long, exchange string, pair string, range_start date, "
          "range_end date, page_no int, fetched_at timestamp, status int, body string")
ENDPOINTS = {
    "binance": "https://api.binance.com/api/v3/klines",
    "upbit": "https://api.upbit.com/v1/candles/days",
}


def first_cursor(exchange: str, start: dt.date, end: dt.date) -> str:
    if exchange == "binance":
        return str((start - dt.date(1970, 1, 1)).days * DAY_MS)
    return (end + dt.timedelta(days=1)).isoformat() + "T00:00:00"


def next_cursor(exchange: str, body: str) -> tuple[str | None, dt.date | None]:
    """Cursor after a page, and the page's last candle date; None when it is empty."""
    items = json.loads(body)
    if not items:
        return None, None
    last = items[-1]
    if exchange == "binance":
        open_ms = int(last[0])
        return str(open_ms + DAY_MS), dt.date(1970, 1, 1) + dt.timedelta(days=open_ms // DAY_MS)
    day = str(last["candle_date_time_kst"])[:10]
    return day + "T00:00:00", dt.date.fromisoformat(day)


class HttpTransport:
    """Requests against the exchanges' public daily candle endpoints."""

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout

    def __call__(self, exchange: str, pair: str, cursor: str, limit: int,
                 end: dt.date) -> tuple[int, str]:
        import urllib.error
        import urllib.parse
        import urllib.request
        if exchange == "binance":
            end_ms = ((end - dt.date(1970, 1, 1)).days + 1) * DAY_MS - 1
            query = {"symbol": pair, "interval": "1d", "startTime": cursor, "endTime": end_ms,
                     "limit": limit}
        else:
            query = {"market": pair, "to": cursor, "count": limit}
        url = ENDPOINTS[exchange] + "?" + urllib.parse.urlencode(query)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


#: Folder of an archive whose pages are stored by pair.
BY_PAIR = "by_pair"


def pair_folder(exchange: str, pair: str) -> str:
    """Where an archive keeps a pair's pages; the name is a digest, as pairs may hold any character."""
    return f"{BY_PAIR}/folder={hashlib.sha256(f'{exchange} {pair}'.encode()).hexdigest()}"


def write_archive(pages, path: str) -> None:
    """Store recorded pages for :class:`ArchiveTransport`, one folder a pair."""
    from pyspark.sql import functions as F
    folder = F.sha2(F.concat_ws(" ", "exchange", "pair"), 256)
    (pages.select("exchange", "pair", "range_end", "cursor", "status", "body", folder.alias("folder"))
     .repartition("folder").write.mode("overwrite").partitionBy("folder").parquet(f"{path}/{BY_PAIR}"))


class ArchiveTransport:
    """Serves recorded pages from a Parquet archive keyed by request cursor.

    The archive has ``exchange, pair, range_end, cursor, status, body``; a
    request not in it answers an empty page.  Each executor loads only the
    rows of the pairs it is asked for.  In an archive that
    :func:`write_archive` wrote, these have a folder of their own, so that
    no reader opens the files of other pairs.
    """

    def __init__(self, path: str):
        self.path = path
        self._pages: dict[tuple[str, str], dict[tuple, tuple[int, str]]] = {}

    def _load(self, exchange: str, pair: str) -> dict[tuple, tuple[int, str]]:
        key = (exchange, pair)
        if key not in self._pages:
            import pyarrow.dataset as ds
            from pyarrow import fs
            store, base = fs.FileSystem.from_uri(self.path) if ":/" in self.path else (fs.LocalFileSystem(), self.path)
            own = f"{base}/{pair_folder(exchange, pair)}"
            where = (ds.field("exchange") == exchange) & (ds.field("pair") == pair)
            if store.get_file_info(f"{base}/{BY_PAIR}").type != fs.FileType.NotFound:
                if store.get_file_info(own).type == fs.FileType.NotFound:
                    return self._pages.setdefault(key, {})
                base = own
            table = ds.dataset(base, format="parquet", filesystem=store).to_table(
                filter=where, columns=["range_end", "cursor", "status", "body"])
            cols = [table.column(n).to_pylist() for n in ["range_end", "cursor", "status", "body"]]
            self._pages[key] = {(e, c): (s, b) for e, c, s, b in zip(*cols)}
        return self._pages[key]

    def __call__(self, exchange: str, pair: str, cursor: str, limit: int,
                 end: dt.date) -> tuple[int, str]:
        return self._load(exchange, pair).get((end, cursor), (200, "[]"))


def _resolve_transport(spec: str | None, options: dict):
    if not spec:
        return HttpTransport(float(options.get("timeout", 30)))
    module, _, attr = spec.partition(":")
    target = getattr(importlib.import_module(module), attr)
    if isinstance(target, type):
        args = {k[len("transport."):]: v for k, v in options.items() if k.startswith("transport.")}
        return target(**args)
    return target


class Slice(InputPartition):
    def __init__(self, fetch_id: int, exchange: str, pair: str, start: str, end: str):
        super().__init__((fetch_id, exchange, pair, start, end))
        self.fetch_id, self.exchange, self.pair, self.start, self.end = fetch_id, exchange, pair, start, end


def plan_slices(exchange: str, pairs: list[str], start: dt.date, end: dt.date,
                slice_days: int) -> list[tuple[str, dt.date, dt.date]]:
    out = []
    for pair in pairs:
        lo = start
        while lo <= end:
            hi = min(end, lo + dt.timedelta(days=slice_days - 1))
            out.append((pair, lo, hi))
            lo = hi + dt.timedelta(days=1)
    return out


class ExchangePagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self) -> list[InputPartition]:
        o = self.options
        exchange = o.get("exchange", "binance")
        if "ranges" in o:
            ranges = [(p, dt.date.fromisoformat(a), dt.date.fromisoformat(b))
                      for p, a, b in json.loads(o["ranges"])]
        else:
            pairs = [p for p in o.get("pairs", "").split(",") if p]
            ranges = plan_slices(exchange, pairs, dt.date.fromisoformat(o["start"]),
                                 dt.date.fromisoformat(o["end"]),
                                 int(o.get("slice_days", PAGE_SIZE[exchange])))
        base = int(o.get("fetch_id_base", 0))
        return [Slice(base + i, exchange, p, a.isoformat(), b.isoformat())
                for i, (p, a, b) in enumerate(ranges)]

    def read(self, partition: Slice) -> Iterator[tuple]:
        o = self.options
        transport = _resolve_transport(o.get("transport"), o)
        pause = float(o.get("pause_seconds", 0.2))
        limit = int(o.get("limit", PAGE_SIZE[partition.exchange]))
        start, end = dt.date.fromisoformat(partition.start), dt.date.fromisoformat(partition.end)
        cursor = first_cursor(partition.exchange, start, end)
        page_no = failures = 0
        retries = int(o.get("retries", 5))
        while self._more(partition.exchange, cursor, start, end):
            status, body = transport(partition.exchange, partition.pair, cursor, limit, end)
            yield ((partition.fetch_id << 32) + page_no, partition.fetch_id, partition.exchange,
                   partition.pair, start, end, page_no, dt.datetime.now(dt.timezone.utc),
                   int(status), body)
            page_no += 1
            after, problem = None, f"status {status}"
            if status == 200:
                try:
                    (after, _), problem = next_cursor(partition.exchange, body), None
                except (ValueError, KeyError, IndexError, TypeError):
                    problem = "unreadable page"
            if problem:
                if failures == retries:
                    if o.get("on_error", "fail") == "stop":
                        break
                    raise RuntimeError(f"{partition.exchange} {partition.pair} at {cursor}: {problem}, {failures + 1} times")
                failures += 1
                time.sleep(pause * 2 ** failures)
                continue
            cursor, failures = after, 0
            if pause and cursor is not None:
                time.sleep(pause)

    @staticmethod
    def _more(exchange: str, cursor: str | None, start: dt.date, end: dt.date) -> bool:
        """Whether the slice still has a page to request from ``cursor``."""
        if cursor is None:
            return False
        if exchange == "binance":
            return int(cursor) < ((end - dt.date(1970, 1, 1)).days + 1) * DAY_MS
        return dt.date.fromisoformat(cursor[:10]) > start


class ExchangePagesSource(DataSource):
    """``spark.read.format("exchange_pages")``: raw candle pages per pair and slice.

    A failed request is repeated after a growing pause; after ``retries``
    failures (5) the task fails, or with ``on_error=stop`` the slice ends.
    Failed answers are rows too, with their status.

    Options: ``exchange`` (binance or upbit), ``pairs`` (comma-separated)
    with ``start`` and ``end`` (ISO dates, inclusive) and ``slice_days``, or
    ``ranges`` (JSON list of ``[pair, start, end]``); ``transport``
    (``module:attribute``; a class is built from ``transport.*`` options),
    ``pause_seconds``, ``limit``, ``fetch_id_base``.
    """

    @classmethod
    def name(cls) -> str:
        return "exchange_pages"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ExchangePagesReader(dict(self.options))


def register(spark) -> None:
    """Register the ``exchange_pages`` format with a session."""
    from candlewick.session import ship_package
    ship_package(spark)
    spark.dataSource.register(ExchangePagesSource)
