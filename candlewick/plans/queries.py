"""Named queries over a data folder.

Each function takes a session and the folder holding the stored tables
(``price_bars``, ``universes``, ``target_weights``, ...) and returns a lazy
DataFrame.  They compose the operators of :mod:`candlewick.operators` with
the library's default parameters; call the operators directly for other
parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.ewm import ewm_mean as _ewm
from candlewick.operators import features as fx
from candlewick.operators import indicators as ix
from candlewick.operators import metrics as mx
from candlewick.operators import portfolio as px
from candlewick.operators import ingest as ig
from candlewick.operators import lookahead as lx
from candlewick.operators import quality as qx
from candlewick.operators import exchange as xx
from candlewick.operators import rewards as rw
from candlewick.operators import scoring as sc
from candlewick.operators import training as tr
from candlewick.operators.ranking import with_rank
from candlewick.plans import jobs
from candlewick.schemas import BAR_VALUES, LOOKBACK, PRICE_BARS, WIDE_FEATURES
from candlewick.session import materialize, new_work_dir
from candlewick.sources import bars as bx
from candlewick.sources.tables import read_table

# ---------------------------------------------------------------- inputs


def bars(spark: SparkSession, root: str) -> DataFrame:
    return bx.load_bars(spark, root)


def universes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "universes").select("universe_id", "symbol", "position").distinct()


def target_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "target_weights").select(
        "strategy_id", "universe_id", "date", "symbol", "weight")


def raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw feature rows, materialised: every later stage reads them."""
    return materialize(fx.raw_feature_rows(bars(spark, root), universes(spark, root)), "feature-rows")


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Normalised feature rows with split labels, materialised once."""
    return materialize(fx.with_split(fx.zscore(raw_rows(spark, root))), "split-rows")


def price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Closes and split labels on feature dates, materialised once."""
    return materialize(fx.price_rows(fx.raw_feature_rows(bars(spark, root), universes(spark, root))), "price-rows")


def decisions(spark: SparkSession, root: str, split: DataFrame | None = None) -> DataFrame:
    return px.evaluation_rows(split if split is not None else price_rows(spark, root))


def ledger_rows(spark: SparkSession, root: str, split: DataFrame | None = None) -> DataFrame:
    """The ledger with its working columns; pass ``split`` to reuse feature rows."""
    grid = px.decision_grid(target_weights(spark, root), universes(spark, root),
                            decisions(spark, root, split))
    return materialize(px.ledger(grid), "ledger")


def equity_rows(spark: SparkSession, root: str) -> DataFrame:
    return px.equity_curve(ledger_rows(spark, root))


def bench_rows(spark: SparkSession, root: str) -> DataFrame:
    return px.buy_and_hold(price_rows(spark, root))


def aligned_rows(spark: SparkSession, root: str) -> DataFrame:
    """Equity and benchmark values on common dates, from one feature stage."""
    split = price_rows(spark, root)
    equity = px.equity_curve(ledger_rows(spark, root, split))
    return px.with_benchmark(equity, px.buy_and_hold(split))


# ---------------------------------------------------------------- bar store


def load_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars: one row per (symbol, date), the latest landed row without nulls."""
    return bars(spark, root)


def dedupe_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """The last landed row per (symbol, date), nulls included."""
    return bx.dedupe_keep_last(read_table(spark, root, "price_bars"))


def filter_date_range(spark: SparkSession, root: str, start_date=None, end_date=None) -> DataFrame:
    """Clean bars within inclusive date bounds."""
    return bx.filter_date_range(bars(spark, root), start_date, end_date)


def filter_symbols(spark: SparkSession, root: str, symbols=None) -> DataFrame:
    """Clean bars of the given symbols; by default those of some universe."""
    chosen = symbols if symbols is not None else bx.universe_symbols(universes(spark, root))
    return bx.filter_symbols(bars(spark, root), chosen)


def latest_bars(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each symbol's n most recent bars, values rounded to two decimals."""
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    top = bars(spark, root).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return top.select("symbol", "date", *[F.round(c, 2).alias(c) for c in BAR_VALUES])


# ---------------------------------------------------------------- indicators


def daily_return(spark: SparkSession, root: str) -> DataFrame:
    return ix.add_daily_return(bars(spark, root)).select("symbol", "date", "daily_return")


def ma5_ratio(spark: SparkSession, root: str) -> DataFrame:
    return bars(spark, root).select("symbol", "date", ix.ma_ratio_col(ix.MA_SHORT).alias("ma5_ratio"))


def ma20_ratio(spark: SparkSession, root: str) -> DataFrame:
    return bars(spark, root).select("symbol", "date", ix.ma_ratio_col(ix.MA_LONG).alias("ma20_ratio"))


def rsi(spark: SparkSession, root: str) -> DataFrame:
    return ix.add_rsi(bars(spark, root)).select("symbol", "date", "rsi")


def volatility(spark: SparkSession, root: str) -> DataFrame:
    return ix.add_volatility(bars(spark, root)).select("symbol", "date", "volatility")


def volume_change(spark: SparkSession, root: str) -> DataFrame:
    return bars(spark, root).select("symbol", "date", ix.volume_change_col().alias("volume_change"))


def macd(spark: SparkSession, root: str) -> DataFrame:
    return ix.add_macd(bars(spark, root), signal=False).select("symbol", "date", "macd")


def macd_signal(spark: SparkSession, root: str) -> DataFrame:
    return ix.add_macd(bars(spark, root)).select("symbol", "date", "macd_signal")


def bb_position(spark: SparkSession, root: str) -> DataFrame:
    return bars(spark, root).select("symbol", "date", ix.bb_position_col().alias("bb_position"))


def momentum(spark: SparkSession, root: str) -> DataFrame:
    return bars(spark, root).select("symbol", "date", ix.momentum_col().alias("momentum"))


def ewm_mean(spark: SparkSession, root: str, span: float | None = 12, alpha: float | None = None,
             min_periods: int = 1) -> DataFrame:
    """Bias-adjusted exponential mean of each symbol's close (span 12 by default)."""
    if alpha is not None:
        span = None
    df = _ewm(bars(spark, root), "close", "ewm_mean", ["symbol"], "date",
              span=span, alpha=alpha, min_periods=min_periods)
    return df.select("symbol", "date", "ewm_mean")


def indicators(spark: SparkSession, root: str) -> DataFrame:
    return ix.indicators(bars(spark, root))


def drop_warmup_rows(spark: SparkSession, root: str) -> DataFrame:
    return ix.warmup_rows(bars(spark, root))


# ---------------------------------------------------------------- features


def align_assets(spark: SparkSession, root: str) -> DataFrame:
    aligned = fx.align_indicators(ix.indicators(bars(spark, root)), universes(spark, root))
    return aligned.select("universe_id", "date", F.col("row_index").cast("bigint").alias("row_index"))


def _cross(spark, root):
    return fx.add_cross_features(
        fx.align_indicators(ix.indicators(bars(spark, root)), universes(spark, root)))


def rolling_correlation(spark: SparkSession, root: str) -> DataFrame:
    return _cross(spark, root).select("universe_id", "date", "corr")


def return_spread(spark: SparkSession, root: str) -> DataFrame:
    return _cross(spark, root).select("universe_id", "date", "spread")


def drop_non_finite_rows(spark: SparkSession, root: str) -> DataFrame:
    return _cross(spark, root).where(fx.all_finite()).select("universe_id", "date")


def feature_stats(spark: SparkSession, root: str) -> DataFrame:
    return fx.feature_stats(raw_rows(spark, root))


def zscore_features(spark: SparkSession, root: str) -> DataFrame:
    return fx.to_long(fx.zscore(raw_rows(spark, root)))


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Whole feature job: writes the long feature table and statistics, returns the table."""
    paths = jobs.feature_job(spark, root, new_work_dir(spark, "feature-job"))
    return spark.read.parquet(paths["features"])


def widen_features(spark: SparkSession, root: str) -> DataFrame:
    return fx.zscore(raw_rows(spark, root)).select("universe_id", "date", *WIDE_FEATURES)


def chronological_split(spark: SparkSession, root: str, ratio: float = 0.8) -> DataFrame:
    rows = fx.with_split(raw_rows(spark, root).select("universe_id", "date", "fidx"), ratio)
    return rows.select("universe_id", "date", "split")


def attach_prices(spark: SparkSession, root: str) -> DataFrame:
    rows = raw_rows(spark, root)
    legs = F.array(F.struct(F.col("sym0").alias("symbol"), F.lit(0).alias("position"),
                            F.col("a0_close").alias("close")),
                   F.struct(F.col("sym1").alias("symbol"), F.lit(1).alias("position"),
                            F.col("a1_close").alias("close")))
    return rows.select("universe_id", "date", F.inline(legs))


def training_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Whole dataset job: writes one table with a split column and returns it."""
    paths = jobs.dataset_job(spark, root, new_work_dir(spark, "dataset-job"))
    return spark.read.parquet(paths["dataset"]).select(
        "universe_id", "date", "row_index", "split", "features", "closes")


def market_series(spark: SparkSession, root: str) -> DataFrame:
    """Each universe leg's bars with its normalised RSI and volatility on feature dates."""
    norm = fx.zscore(raw_rows(spark, root))
    legs = F.array(
        F.struct(F.col("sym0").alias("symbol"), F.col("a0_rsi").alias("rsi_z"),
                 F.col("a0_volatility").alias("volatility_z")),
        F.struct(F.col("sym1").alias("symbol"), F.col("a1_rsi").alias("rsi_z"),
                 F.col("a1_volatility").alias("volatility_z")))
    z = norm.select("universe_id", "date", F.inline(legs))
    series = bars(spark, root).join(universes(spark, root).select("universe_id", "symbol"), "symbol")
    out = series.join(z, ["universe_id", "symbol", "date"], "left")
    return out.select("universe_id", "symbol", "date", "open", "high", "low", "close",
                      "rsi_z", "volatility_z")


# ---------------------------------------------------------------- portfolio


def evaluation_rows(spark: SparkSession, root: str) -> DataFrame:
    return decisions(spark, root).select("universe_id", "split", "date", "next_date", "step")


def forward_returns(spark: SparkSession, root: str) -> DataFrame:
    return px.forward_returns(raw_rows(spark, root))


def strategy_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Writes the ledger table of every strategy and returns it."""
    paths = jobs.ledger_job(spark, root, new_work_dir(spark, "ledger-job"))
    return spark.read.parquet(paths["ledger"]).select(*px.LEDGER_COLUMNS)


def best_fixed_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per universe, the constant allocation with the highest train reward, and how it does on the test split."""
    rows = materialize(decisions(spark, root), "decisions")
    best = materialize(px.best_fixed_mix(rows), "fixed-mixes")
    ledger = materialize(px.fixed_mix_ledger(best, rows), "fixed-mix-ledger")
    rewards = ledger.groupBy("universe_id").agg(F.sum("reward").alias("test_reward"))
    series = mx.series_metrics(px.equity_curve(ledger), ["universe_id"])
    return best.join(rewards, "universe_id", "left").join(series, "universe_id", "left").select(
        "universe_id", "w0", "w1", "cash", "train_reward", "test_reward", *mx.METRICS)


def excess_return_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Per strategy, its mean return over buy-and-hold and the range that luck alone would explain."""
    return mx.mean_confidence(mx.excess_returns(aligned_rows(spark, root)))


def lookahead_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's close and momentum as known two days after its date, beside today's revised values."""
    return lx.known_and_final(read_table(spark, root, "price_bars"))


def weight_history(spark: SparkSession, root: str) -> DataFrame:
    """Per strategy decision date, the weights held in each leg (the allocation history)."""
    rows = ledger_rows(spark, root)
    legs = F.array(F.struct(F.col("sym0").alias("symbol"), F.col("w0").alias("weight")),
                   F.struct(F.col("sym1").alias("symbol"), F.col("w1").alias("weight")),
                   F.struct(F.lit("CASH").alias("symbol"), F.col("wc").alias("weight")))
    return rows.select("strategy_id", "universe_id", "date", F.inline(legs))


def turnover(spark: SparkSession, root: str) -> DataFrame:
    return ledger_rows(spark, root).select("strategy_id", "date", "turnover", "cost")


def net_portfolio_return(spark: SparkSession, root: str) -> DataFrame:
    return ledger_rows(spark, root).select("strategy_id", "date", "net_return")


def ema_sharpe(spark: SparkSession, root: str) -> DataFrame:
    return ledger_rows(spark, root).select("strategy_id", "date", "ema_sharpe")


def step_reward(spark: SparkSession, root: str) -> DataFrame:
    return ledger_rows(spark, root).select("strategy_id", "date", "reward")


def weighted_returns(spark: SparkSession, root: str) -> DataFrame:
    rows = ledger_rows(spark, root)
    legs = F.array(
        F.struct(F.col("sym0").alias("symbol"), F.col("w0").alias("weight"), F.col("r0").alias("fwd_return")),
        F.struct(F.col("sym1").alias("symbol"), F.col("w1").alias("weight"), F.col("r1").alias("fwd_return")),
        F.struct(F.lit("CASH").alias("symbol"), F.col("wc").alias("weight"), F.lit(0.0).alias("fwd_return")))
    out = rows.select("strategy_id", "date", F.inline(legs))
    return out.withColumn("contribution", F.col("weight") * F.col("fwd_return"))


def equity_curve(spark: SparkSession, root: str) -> DataFrame:
    return equity_rows(spark, root).select("strategy_id", "date", "value")


def drawdown_series(spark: SparkSession, root: str) -> DataFrame:
    return mx.with_drawdown(equity_curve(spark, root), ["strategy_id"]).select(
        "strategy_id", "date", "drawdown")


def equity_returns(spark: SparkSession, root: str) -> DataFrame:
    w = Window.partitionBy("strategy_id").orderBy("date")
    rows = mx.with_returns(equity_curve(spark, root), ["strategy_id"])
    return (rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > 1)
            .select("strategy_id", "date", "ret"))


def buy_and_hold(spark: SparkSession, root: str) -> DataFrame:
    return bench_rows(spark, root)


def align_with_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return aligned_rows(spark, root).select("strategy_id", "date", "value", "bench_value")


def cumulative_return(spark: SparkSession, root: str) -> DataFrame:
    return mx.series_metrics(equity_curve(spark, root), ["strategy_id"]).select(
        "strategy_id", "cumulative_return")


def sharpe_ratio(spark: SparkSession, root: str) -> DataFrame:
    m = mx.series_metrics(equity_curve(spark, root), ["strategy_id"])
    return m.where(F.col("n_returns") >= 1).select("strategy_id", "sharpe_ratio")


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return mx.series_metrics(equity_curve(spark, root), ["strategy_id"]).select(
        "strategy_id", "max_drawdown")


def _paired(spark, root):
    return mx.paired_metrics(aligned_rows(spark, root))


def compare_strategies(spark: SparkSession, root: str) -> DataFrame:
    return mx.compare(_paired(spark, root))


def format_metrics(spark: SparkSession, root: str) -> DataFrame:
    return mx.format_metric_table(compare_strategies(spark, root))


def evaluate_strategies(spark: SparkSession, root: str) -> DataFrame:
    """Every strategy against buy-and-hold of its universe's first asset.

    Strategy and benchmark metrics come from one pass over the common
    timeline.  Equity dates are test-split rows from the lookback row
    onwards, all of which carry a benchmark value, so the common timeline is
    the whole equity curve.
    """
    paths = jobs.backtest_job(spark, root, new_work_dir(spark, "backtest-job"))
    return spark.read.parquet(paths["metrics"]).select("strategy_id", "universe_id", "n_steps", "cumulative_return", "sharpe_ratio",
                      "max_drawdown", "bench_cumulative_return", "bench_sharpe_ratio",
                      "bench_max_drawdown")


def best_strategy(spark: SparkSession, root: str) -> DataFrame:
    totals = ledger_rows(spark, root).groupBy("universe_id", "strategy_id").agg(
        F.sum("reward").alias("total_reward"))
    best = F.min_by(F.struct("strategy_id", "total_reward"),
                    F.struct(-F.col("total_reward"), F.col("strategy_id")))
    return totals.groupBy("universe_id").agg(best.alias("_b")).select(
        "universe_id", "_b.strategy_id", "_b.total_reward")


def strategy_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    ev = evaluate_strategies(spark, root)
    ranked = with_rank(ev, [F.col("sharpe_ratio").desc(), F.col("strategy_id")], group="universe_id")
    return ranked.select("universe_id", "strategy_id", F.col("rank").cast("int").alias("rank"),
                         "sharpe_ratio", "cumulative_return", "max_drawdown")


def strategy_cost_report(spark: SparkSession, root: str) -> DataFrame:
    """Turnover, fees and fee drag of each strategy, the costliest ranked first."""
    report = px.cost_report(ledger_rows(spark, root))
    # Adding zero turns a negative zero into zero, which sorts as equal.
    return with_rank(report, [(F.round("fee_drag", 9) + 0.0).desc(), F.col("strategy_id")], "cost_rank")


def strategy_return_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each strategy's net returns."""
    q = F.percentile_approx("net_return", [0.05, 0.5, 0.95], accuracy)
    out = ledger_rows(spark, root).groupBy("strategy_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("strategy_id", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p95"))


# ---------------------------------------------------------------- scoring


def network(spark: SparkSession, root: str) -> sc.AllocationNetwork:
    return sc.AllocationNetwork.from_table(read_table(spark, root, "policy_params"))


def _legs(spark, root):
    return fx.universe_legs(universes(spark, root))


def lookback_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per strategy decision, the 443-value observation (float32)."""
    split = split_rows(spark, root)
    return sc.lookback_vectors(split, ledger_rows(spark, root, split))


def score_observations(spark: SparkSession, root: str) -> DataFrame:
    """The network's clipped action for every strategy observation."""
    return sc.score(spark, lookback_vectors(spark, root), network(spark, root))


def complete_holdings(spark: SparkSession, root: str) -> DataFrame:
    holdings = read_table(spark, root, "holdings").select(
        "account_id", "universe_id", "symbol", "weight", "as_of")
    return sc.complete_holdings(holdings, _legs(spark, root))


def latest_lookback_vector(spark: SparkSession, root: str) -> DataFrame:
    """Per account, its universe's newest 20 feature rows then its holdings."""
    windows = sc.latest_windows(fx.newest_zscores(raw_rows(spark, root), LOOKBACK))
    obs = sc.account_observations(windows, complete_holdings(spark, root))
    return obs.select("account_id", "date", "obs")


def recommendation_rows(spark: SparkSession, root: str) -> DataFrame:
    windows = sc.latest_windows(fx.newest_zscores(raw_rows(spark, root), LOOKBACK))
    obs = sc.account_observations(windows, complete_holdings(spark, root))
    scored = sc.score(spark, obs, network(spark, root))
    return materialize(sc.recommendations(scored, _legs(spark, root)))


def recommend_weights(spark: SparkSession, root: str) -> DataFrame:
    """Whole serving job: writes the recommendations table and returns it."""
    paths = jobs.recommend_job(spark, root, new_work_dir(spark, "recommend-job"))
    return spark.read.parquet(paths["recommendations"]).select(
        "account_id", "date", "symbol", "weight", "weight_change")


def weight_changes(spark: SparkSession, root: str) -> DataFrame:
    return recommendation_rows(spark, root).select(
        "account_id", "symbol", "current", F.col("weight").alias("recommended"),
        F.col("weight_change").alias("change"))


def recommendation_json(spark: SparkSession, root: str) -> DataFrame:
    return sc.recommendation_json(recommendation_rows(spark, root))


def recommendation_messages(spark: SparkSession, root: str) -> DataFrame:
    return sc.recommendation_messages(recommendation_rows(spark, root))


def softmax_weights(spark: SparkSession, root: str) -> DataFrame:
    return sc.momentum_softmax(raw_rows(spark, root))


def train_allocation_policy(spark: SparkSession, root: str, iterations: int = 2,
                            population: int = 8, seed: int = 7) -> DataFrame:
    """Fit an allocation network on every universe's train split (evolution strategies).

    Starts from a seeded random network of the scoring architecture and
    returns the fitted parameters in the parameter-table layout, written to
    the shared folder.
    """
    split = split_rows(spark, root)
    net, _ = tr.train(spark, split, tr.random_network(seed=seed), iterations=iterations,
                      population=population, seed=seed)
    path = new_work_dir(spark, "trained-policy")
    tr.to_param_table(spark, net, f"es-{seed}-{iterations}x{population}").write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def policy_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Closed-loop run of the allocation network on every universe's test split."""
    return sc.policy_backtest(spark, split_rows(spark, root), network(spark, root))


# ---------------------------------------------------------------- rewards


def reward_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reward_log").select("run_id", "step", "reward", "done", "logged_at")


def run_reward_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per training run, steps and total reward of each completed episode."""
    return rw.episode_totals(reward_log(spark, root))


def reward_block_means(spark: SparkSession, root: str, k: int = rw.BLOCK_EPISODES) -> DataFrame:
    """Mean episode total of each complete block of k episodes per run."""
    return rw.block_means(rw.episode_totals(reward_log(spark, root)), k)


# ---------------------------------------------------------------- pages and ingest


def exchange_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetched pages, read with the fixed page schema."""
    return jobs.read_pages(spark, root)


def symbol_map(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "symbol_map").select("exchange", "symbol", "pair", "quote_currency")


def landed_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_bars").select(*PRICE_BARS.fieldNames())


def quarantine_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetched pages that yield no candle, with the reason (written apart from usable pages)."""
    paths = jobs.page_quarantine_job(spark, root, new_work_dir(spark, "page-quarantine"))
    return spark.read.parquet(paths["quarantine"]).select(
        "page_id", "exchange", "pair", "status", "reason")


def map_exchange_symbols(spark: SparkSession, root: str, exchange: str = "binance") -> DataFrame:
    """Each stored symbol with its pair on an exchange (null when it has none)."""
    syms = landed_bars(spark, root).select("symbol").distinct()
    pairs = symbol_map(spark, root).where(F.col("exchange") == exchange).select("symbol", "pair")
    out = syms.join(pairs, "symbol", "left")
    return out.select("symbol", F.lit(exchange).alias("exchange"), "pair")


def _incoming(spark, root, exchange="binance"):
    return ig.incoming_bars(exchange_pages(spark, root), symbol_map(spark, root), exchange)


def new_bars(spark: SparkSession, root: str) -> DataFrame:
    return ig.new_bars(_incoming(spark, root), landed_bars(spark, root)).select(
        "symbol", "date", *BAR_VALUES)


def union_bars(spark: SparkSession, root: str) -> DataFrame:
    return ig.union_bars(landed_bars(spark, root), exchange_pages(spark, root), symbol_map(spark, root))


def reconcile_pages_with_store(spark: SparkSession, root: str) -> DataFrame:
    return ig.reconcile(_incoming(spark, root), bars(spark, root))


def ingest_bars(spark: SparkSession, root: str) -> DataFrame:
    """Decode both exchanges' pages and merge them into one store per exchange.

    The binance store starts as the clean stored bars; the upbit store
    starts empty.  Runs the ingest job (stores, ingest counts, skipped-page
    report) under the shared folder and returns both stores.
    """
    paths = jobs.ingest_job(spark, root, new_work_dir(spark, "ingest-job"))
    return jobs.read_stores(spark, paths["stores"])


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per exchange and symbol: candles fetched and keys new to that store."""
    pages = exchange_pages(spark, root)
    smap = symbol_map(spark, root)
    incoming = (ig.incoming_bars(pages, smap, "binance").withColumn("exchange", F.lit("binance"))
                .unionByName(ig.incoming_bars(pages, smap, "upbit").withColumn("exchange", F.lit("upbit"))))
    return ig.ingest_counts(incoming, landed_bars(spark, root))


def exchange_premium(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's KRW price against its USDT price at the exchange rate the day's assets imply."""
    return xx.exchange_premium(_incoming(spark, root), _incoming(spark, root, "upbit"))


def backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges that were requested from an exchange but never received, to be requested again."""
    return xx.open_ranges(read_table(spark, root, "fetch_log"))


# ---------------------------------------------------------------- quality


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return qx.bar_quality_report(landed_bars(spark, root), bars(spark, root))


def validate_weights(spark: SparkSession, root: str) -> DataFrame:
    """Checks of every published strategy day; invalid days are also written to a quarantine."""
    paths = jobs.weight_validation_job(spark, root, new_work_dir(spark, "weight-checks"))
    return spark.read.parquet(paths["checks"])


def universe_coverage(spark: SparkSession, root: str) -> DataFrame:
    holdings = read_table(spark, root, "holdings").select("universe_id", "account_id")
    rows = fx.with_split(raw_rows(spark, root).select("universe_id", "date", "fidx"))
    return qx.universe_coverage(universes(spark, root), rows, target_weights(spark, root), holdings)
