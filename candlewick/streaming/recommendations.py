"""Account recommendations refreshed whenever new bars land.

Every new bar moves the full-sample feature statistics of the universes
holding its symbol, so no per-key state can carry a recommendation
forward.  Each micro-batch appends its landed rows to a bar log and
recomputes, from all rows seen so far, the recommendations of accounts
whose universe holds a symbol the batch touched; other universes' features
cannot have changed.  Results are written per batch id, keyed by account,
symbol and feature date; a replayed batch overwrites its own folder.  An
account's current recommendation comes from the newest batch that
recomputed it.  Run with ``availableNow`` so each trigger processes what
has landed and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.schemas import PRICE_BARS


def _log(base: str) -> str:
    return f"{base}/bars_log"


def _recs(base: str) -> str:
    return f"{base}/recommendations"


def start(landed: DataFrame, recommend: Callable[[DataFrame, DataFrame], DataFrame], base: str,
          checkpoint: str) -> StreamingQuery:
    """Stream landed bar rows into refreshed recommendations.

    ``recommend(seen, touched)`` maps all landed rows seen so far and the
    batch's distinct symbols to the recommendations of the accounts whose
    universe holds one of those symbols.
    """
    spark = landed.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        batch_path = f"{_log(base)}/batch_id={batch_id}"
        batch.select(*PRICE_BARS.fieldNames()).write.mode("overwrite").parquet(batch_path)
        touched = spark.read.parquet(batch_path).select("symbol").distinct()
        seen = spark.read.schema(PRICE_BARS).parquet(_log(base)).select(*PRICE_BARS.fieldNames())
        recs = recommend(seen, touched).select("account_id", "date", "symbol", "weight",
                                               "weight_change")
        recs.write.mode("overwrite").parquet(f"{_recs(base)}/batch_id={batch_id}")

    return (landed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def all_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Every written recommendation with the batch that wrote it."""
    return spark.read.parquet(_recs(base))


def current_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Each account's rows from the newest batch that recomputed it."""
    recs = all_recommendations(spark, base)
    newest = recs.groupBy("account_id").agg(F.max("batch_id").alias("batch_id"))
    return recs.join(newest, ["account_id", "batch_id"], "left_semi").select(
        "account_id", "date", "symbol", "weight", "weight_change")
