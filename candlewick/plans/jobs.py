"""End-to-end jobs that write their tables.

Each job reads the stored tables of ``root`` and writes Parquet tables under
``out`` (a folder every executor can reach).  Writes replace the job's own
output folders, so re-running a job gives the same tables.  Every job
returns the paths it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import features as fx
from candlewick.operators import metrics as mx
from candlewick.operators import portfolio as px
from candlewick.operators import quality as qx
from candlewick.operators import scoring as sc
from candlewick.operators import ingest as ig
from candlewick.schemas import BAR_VALUES, EXCHANGE_PAGES, LOOKBACK
from candlewick.session import path_exists
from candlewick.sources import bars as bx
from candlewick.sources import pages as pg
from candlewick.sources import sinks as sk
from candlewick.sources.tables import read_table, table_path


def _write(df: DataFrame, path: str, *partition: str) -> str:
    writer = df.write.mode("overwrite")
    if partition:
        writer = writer.partitionBy(*partition)
    writer.parquet(path)
    return path


def _universes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "universes").select("universe_id", "symbol", "position").distinct()


def _weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "target_weights").select(
        "strategy_id", "universe_id", "date", "symbol", "weight")


def feature_job(spark: SparkSession, root: str, out: str, publish: bool = True,
                **bar_options) -> dict[str, str]:
    """Normalised feature rows; with ``publish``, also the long table and statistics.

    ``rows`` is the wide working table (raw closes, 22 normalised values,
    split labels) that the dataset, ledger and serving jobs read.  Bars come
    through :func:`load_bars`; any date bounds in ``bar_options`` apply to
    the bars only, so every window sees the full loaded history (date
    filters on features go after all windows, on the written table).
    """
    bars = bx.load_bars(spark, root, **bar_options)
    raw = fx.raw_feature_rows(bars, _universes(spark, root))
    raw_path = _write(raw, f"{out}/feature_rows_raw")
    raw = spark.read.parquet(raw_path)
    paths = {"raw": raw_path}
    if publish:
        paths["stats"] = _write(fx.feature_stats(raw), f"{out}/feature_stats")
    paths["rows"] = _write(fx.with_split(fx.zscore(raw)), f"{out}/feature_rows")
    if publish:
        paths["features"] = _write(fx.to_long(spark.read.parquet(paths["rows"])), f"{out}/features")
    return paths


def dataset_job(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """One training table with a ``split`` column, partitioned by split."""
    paths = feature_job(spark, root, f"{out}/features", publish=False)
    rows = spark.read.parquet(paths["rows"])
    table = rows.select("universe_id", "date", F.col("fidx").cast("bigint").alias("row_index"),
                        "split", fx.feature_array().alias("features"),
                        F.array("a0_close", "a1_close").alias("closes"))
    paths["dataset"] = _write(table, f"{out}/training_dataset", "split")
    return paths


def ledger_job(spark: SparkSession, root: str, out: str,
               features: dict[str, str] | None = None) -> dict[str, str]:
    """The strategy ledger of every published strategy on its test split."""
    if features is None:
        raw = fx.raw_feature_rows(bx.load_bars(spark, root), _universes(spark, root))
        features = {"rows": _write(fx.price_rows(raw), f"{out}/price_rows")}
    paths = dict(features)
    rows = spark.read.parquet(paths["rows"])
    grid = px.decision_grid(_weights(spark, root), _universes(spark, root), px.evaluation_rows(rows))
    paths["ledger"] = _write(px.ledger(grid), f"{out}/ledger")
    return paths


def backtest_job(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Ledger, equity with benchmark values, weight history and metrics tables."""
    paths = ledger_job(spark, root, out)
    led = spark.read.parquet(paths["ledger"])
    rows = spark.read.parquet(paths["rows"])
    equity = px.with_benchmark(px.equity_curve(led), px.buy_and_hold(rows))
    paths["equity"] = _write(equity.select("strategy_id", "universe_id", "date", "value", "bench_value"),
                             f"{out}/equity")
    history = led.select("strategy_id", "universe_id", "date", "sym0", "sym1",
                         F.col("w0").alias("weight0"), F.col("w1").alias("weight1"),
                         F.col("wc").alias("cash"))
    paths["weights"] = _write(history, f"{out}/weight_history")
    steps = led.groupBy("strategy_id", "universe_id").agg(F.count(F.lit(1)).alias("n_steps"))
    metrics = steps.join(mx.paired_metrics(spark.read.parquet(paths["equity"])), "strategy_id")
    paths["metrics"] = _write(metrics, f"{out}/metrics")
    return paths


def recommend_job(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Recommendations per account and leg from the newest features."""
    raw = fx.raw_feature_rows(bx.load_bars(spark, root), _universes(spark, root))
    paths = {"raw": _write(raw, f"{out}/feature_rows_raw")}
    rows = fx.newest_zscores(spark.read.parquet(paths["raw"]), LOOKBACK)
    unis = _universes(spark, root)
    legs = fx.universe_legs(unis)
    holdings = read_table(spark, root, "holdings").select(
        "account_id", "universe_id", "symbol", "weight", "as_of")
    obs = sc.account_observations(sc.latest_windows(rows), sc.complete_holdings(holdings, legs))
    net = sc.AllocationNetwork.from_table(read_table(spark, root, "policy_params"))
    recs = sc.recommendations(sc.score(spark, obs, net), legs)
    paths["recommendations"] = _write(recs, f"{out}/recommendations")
    return paths


def page_quarantine_job(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the fetched pages that yield no candle, with the reason."""
    status = pg.page_status(read_table(spark, root, "exchange_pages"))
    return {"quarantine": _write(status.where(F.col("reason").isNotNull()).drop("body"),
                                 f"{out}/pages_quarantine")}


def weight_validation_job(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Per strategy day checks; invalid days quarantined apart from valid ones."""
    checks = qx.validate_weights(_weights(spark, root), fx.universe_legs(_universes(spark, root)))
    path = _write(checks, f"{out}/weight_checks")
    checks = spark.read.parquet(path)
    return {
        "checks": path,
        "quarantine": _write(checks.where(~F.col("valid")), f"{out}/weight_days_quarantine"),
        "valid": _write(checks.where(F.col("valid")), f"{out}/weight_days_valid"),
    }



def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetched pages read with the fixed page schema."""
    return spark.read.schema(EXCHANGE_PAGES).parquet(table_path(root, "exchange_pages"))


def ingest_job(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Decode every exchange's pages and merge them into one bar store per exchange.

    The binance store starts from the clean stored bars, the upbit store
    empty; each exchange's candles are upserted (incoming wins) into its
    store, partitioned by symbol and in date order.  Also written: ingest
    counts per exchange and symbol, taken before the merge, and the skipped
    pages counted per exchange and reason.  Re-running with the same pages
    leaves the stores unchanged.
    """
    pages = read_pages(spark, root)
    smap = read_table(spark, root, "symbol_map").select("exchange", "symbol", "pair")
    landed = read_table(spark, root, "price_bars").select("symbol", "date")
    paths = {}
    status = pg.page_status(pages).drop("body")
    paths["skipped_pages"] = _write(
        status.where(F.col("reason").isNotNull())
        .groupBy("exchange", "reason").agg(F.count(F.lit(1)).alias("pages")), f"{out}/skipped_pages")
    incoming = {e: ig.incoming_bars(pages, smap, e) for e in ("binance", "upbit")}
    tagged = incoming["binance"].withColumn("exchange", F.lit("binance")).unionByName(
        incoming["upbit"].withColumn("exchange", F.lit("upbit")))
    paths["counts"] = _write(ig.ingest_counts(tagged, landed), f"{out}/ingest_counts")
    store = f"{out}/stores"
    binance = f"{store}/exchange=binance"
    if not path_exists(spark, binance):
        sk.write_bar_store(bx.load_bars(spark, root), binance)
    for exchange in ("binance", "upbit"):
        sk.upsert_bars(spark, f"{store}/exchange={exchange}", incoming[exchange],
                       staging=f"{out}/staging/{exchange}")
    paths["stores"] = store
    return paths


def read_stores(spark: SparkSession, store: str) -> DataFrame:
    """Both exchanges' stores as one table with an ``exchange`` column."""
    return spark.read.parquet(store).select("exchange", "symbol", "date", *BAR_VALUES)
