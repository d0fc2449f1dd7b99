"""Strategy ledgers kept current while weights are published as a stream.

Weight rows may arrive in any order and late; a late row changes its
strategy's ledger from its date onward.  Each micro-batch appends its rows
to a weight log (one folder per batch id, overwritten on replay), then
recomputes the ledgers of the strategies it touched from their whole logged
history and writes them as that batch's version.  The current ledger of a
strategy is its newest version.  Work per batch grows with the touched
strategies' history, not with the whole table.

Decision rows (features, splits, forward returns) are an input computed
once, as the bars stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import portfolio as px
from candlewick.schemas import TARGET_WEIGHTS


def _log_path(base: str) -> str:
    return f"{base}/weights_log"


def _ledger_path(base: str) -> str:
    return f"{base}/ledger_versions"


def update_batch(spark: SparkSession, base: str, batch: DataFrame, universes: DataFrame,
                 decisions: DataFrame, batch_id: int) -> None:
    """Log one batch of weights and rewrite the touched strategies' ledgers."""
    rows = batch.select(*TARGET_WEIGHTS.fieldNames())
    rows.write.mode("overwrite").parquet(f"{_log_path(base)}/batch_id={batch_id}")
    log = spark.read.schema(TARGET_WEIGHTS).parquet(_log_path(base))
    log = log.select(*TARGET_WEIGHTS.fieldNames())
    touched = spark.read.parquet(f"{_log_path(base)}/batch_id={batch_id}").select("strategy_id").distinct()
    history = log.join(touched, "strategy_id", "left_semi")
    led = px.ledger(px.decision_grid(history, universes, decisions)).select(*px.LEDGER_COLUMNS)
    led.write.mode("overwrite").parquet(f"{_ledger_path(base)}/batch_id={batch_id}")


def start(weights: DataFrame, universes: DataFrame, decisions: DataFrame, base: str,
          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    spark = weights.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        update_batch(spark, base, batch, universes, decisions, batch_id)

    writer = weights.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Each strategy's rows from the newest batch that rewrote it."""
    versions = spark.read.parquet(_ledger_path(base))
    newest = versions.groupBy("strategy_id").agg(F.max("batch_id").alias("batch_id"))
    return versions.join(newest, ["strategy_id", "batch_id"], "left_semi").select(*px.LEDGER_COLUMNS)
