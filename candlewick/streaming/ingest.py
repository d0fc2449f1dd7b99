"""Continuous collection: fetched pages arrive as a stream and merge into the stores.

Each micro-batch decodes its pages, maps pairs to symbols and merges the
candles into one Parquet store per exchange, partitioned by symbol.  A
store row remembers the page it came from (``fetched_at``, ``page_id``), so
a candle wins over stored rows and over candles of pages fetched earlier,
whatever the batch boundaries; no candle is discarded for its age, hence no
watermark.  Only the touched symbol partitions are rewritten, through a
staging folder named after the batch id, so a batch replayed after a
restart rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candlewick.schemas import BAR_VALUES
from candlewick.session import path_exists
from candlewick.sources import pages as pg
from candlewick.sources.bars import latest_per_key

STORE = T.StructType([
    T.StructField("date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in BAR_VALUES],
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
])
EXCHANGES = ("binance", "upbit")


def _order() -> list:
    # Stored rows (no page) rank below any fetched candle.
    return [F.col("page_id").isNotNull(), F.coalesce("fetched_at", F.lit(0).cast("timestamp")),
            F.coalesce("page_id", F.lit(-1).cast("bigint"))]


def read_store(spark: SparkSession, base: str, exchange: str) -> DataFrame:
    path = f"{base}/{exchange}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORE)
    return spark.read.schema(STORE).parquet(path)


def init_stores(spark: SparkSession, base: str, stored_bars: DataFrame) -> None:
    """Start the binance store from stored bars; other stores start empty."""
    rows = stored_bars.select("date", *BAR_VALUES,
                              F.lit(None).cast("timestamp").alias("fetched_at"),
                              F.lit(None).cast("bigint").alias("page_id"), "symbol")
    (rows.repartition("symbol").sortWithinPartitions("symbol", "date")
     .write.mode("overwrite").partitionBy("symbol").parquet(f"{base}/binance"))


def merge_batch(spark: SparkSession, base: str, pages: DataFrame, symbol_map: DataFrame,
                batch_id: int) -> None:
    """Merge one batch of pages into the stores (idempotent per batch id)."""
    for exchange in EXCHANGES:
        candles = pg.binance_candles(pages) if exchange == "binance" else pg.upbit_candles(pages)
        mapped = pg.map_pairs(candles, symbol_map, exchange).select(
            "symbol", "date", *BAR_VALUES, "fetched_at", "page_id")
        staging = f"{base}/_staging/{exchange}/batch={batch_id}"
        store = read_store(spark, base, exchange)
        touched = mapped.select("symbol").distinct()
        both = store.join(touched, "symbol", "left_semi").unionByName(mapped)
        merged = latest_per_key(both, ["symbol", "date"], _order(),
                                [*BAR_VALUES, "fetched_at", "page_id"])
        (merged.select("date", *BAR_VALUES, "fetched_at", "page_id", "symbol")
         .write.mode("overwrite").parquet(staging))
        staged = spark.read.parquet(staging)
        (staged.repartition("symbol").sortWithinPartitions("symbol", "date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("symbol").parquet(f"{base}/{exchange}"))


def start(pages: DataFrame, symbol_map: DataFrame, base: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Stream pages into the stores under ``base``; progress in ``checkpoint``."""
    spark = pages.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, base, batch, symbol_map, batch_id)

    writer = pages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_stores(spark: SparkSession, base: str) -> DataFrame:
    """Both stores with an ``exchange`` column."""
    parts = [read_store(spark, base, e).withColumn("exchange", F.lit(e)) for e in EXCHANGES]
    out = parts[0].unionByName(parts[1])
    return out.select("exchange", "symbol", "date", *BAR_VALUES)
