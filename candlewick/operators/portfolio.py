"""Evaluating published allocations: the strategy ledger and equity curves.

A strategy publishes daily weights for its universe's two symbols and
``CASH``.  It is evaluated on the universe's test split: on each decision
row ``k`` (after the 20-row lookback, up to the second-to-last row) the
weights held earn each leg's return to the next feature row.

Per strategy and decision date the ledger holds turnover (all three legs,
starting from all cash), the fee, the net return, equity, an exponential
Sharpe-like ratio and the training reward.  Running quantities are window
functions over ``strategy_id``; one strategy covers a contiguous run of
calendar days, which bounds each window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.ewm import decayed_sums
from candlewick.operators.features import universe_legs
from candlewick.schemas import (CASH, EMA_RATE, FEE, INITIAL_BALANCE, LOOKBACK, RETURN_COEF,
                                SHARPE_COEF, TURNOVER_PENALTY, VARIANCE_FLOOR)

LEG_WEIGHTS = ["w0", "w1", "wc"]


def _in_split() -> Window:
    return Window.partitionBy("universe_id", "split").orderBy("date")


def evaluation_rows(split_rows: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Decision rows of every universe and split, with next date and leg returns.

    Rows ``k = lookback .. T-2`` of each split; ``step = k - lookback + 1``;
    ``r0``, ``r1`` are the two legs' returns from the row to the next row.
    """
    w = _in_split()
    t = F.count(F.lit(1)).over(Window.partitionBy("universe_id", "split"))
    rows = split_rows.withColumns({
        "next_date": F.lead("date").over(w),
        "_c0n": F.lead("a0_close").over(w),
        "_c1n": F.lead("a1_close").over(w),
        "_t": t,
    })
    rows = rows.where((F.col("k") >= lookback) & (F.col("k") <= F.col("_t") - 2))
    return rows.withColumns({
        "step": (F.col("k") - lookback + 1).cast("int"),
        "r0": (F.col("_c0n") - F.col("a0_close")) / F.col("a0_close"),
        "r1": (F.col("_c1n") - F.col("a1_close")) / F.col("a1_close"),
    }).drop("_c0n", "_c1n", "_t")


def forward_returns(feature_rows: DataFrame) -> DataFrame:
    """Per universe leg, the return from each feature date to the next one.

    Long output ``universe_id, date, next_date, symbol, fwd_return`` with a
    zero-return ``CASH`` leg; the last feature date has no row.
    """
    w = Window.partitionBy("universe_id").orderBy("date")
    rows = feature_rows.withColumns({
        "next_date": F.lead("date").over(w),
        "_c0n": F.lead("a0_close").over(w),
        "_c1n": F.lead("a1_close").over(w),
    }).where(F.col("next_date").isNotNull())
    legs = F.array(
        F.struct(F.col("sym0").alias("symbol"),
                 ((F.col("_c0n") - F.col("a0_close")) / F.col("a0_close")).alias("fwd_return")),
        F.struct(F.col("sym1").alias("symbol"),
                 ((F.col("_c1n") - F.col("a1_close")) / F.col("a1_close")).alias("fwd_return")),
        F.struct(F.lit(CASH).alias("symbol"), F.lit(0.0).alias("fwd_return")))
    return rows.select("universe_id", "date", "next_date", F.inline(legs))


def strategy_spans(weights: DataFrame) -> DataFrame:
    """Each strategy's universe and its first and last published dates."""
    return (weights.groupBy("strategy_id", "universe_id")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def wide_weights(weights: DataFrame, universes: DataFrame) -> DataFrame:
    """Published leg weights per ``(strategy_id, date)``: ``w0, w1, wc``.

    Copies count once; symbols outside the legs are ignored; a missing or
    null weight is left null here.
    """
    tagged = weights.join(universe_legs(universes), "universe_id")
    s = F.col("symbol")
    return (tagged.groupBy("strategy_id", "date")
            .agg(F.max(F.when(s == F.col("sym0"), F.col("weight"))).alias("w0"),
                 F.max(F.when(s == F.col("sym1"), F.col("weight"))).alias("w1"),
                 F.max(F.when(s == F.lit(CASH), F.col("weight"))).alias("wc")))


def decision_grid(weights: DataFrame, universes: DataFrame, decisions: DataFrame) -> DataFrame:
    """Decision rows of each strategy with the weights it holds there.

    A strategy decides on the test-split decision rows of its universe that
    fall within its published span.  The span is expanded to calendar days
    and joined on ``(universe_id, date)``, which spreads a universe with
    many strategies across tasks instead of pairing them on the universe key
    alone.  Days and weights grow with the strategies, and the planner takes
    them for less than they are, so these joins are told to merge both sides
    rather than copy one to every task.
    """
    spans = strategy_spans(weights)
    days = spans.select("strategy_id", "universe_id",
                        F.explode(F.sequence("first_date", "last_date")).alias("date"))
    test = decisions.where(F.col("split") == "test").select(
        "universe_id", "date", "next_date", "k", "step", "sym0", "sym1", "r0", "r1")
    grid = days.hint("merge").join(test, ["universe_id", "date"])
    held = wide_weights(weights, universes)
    grid = grid.join(held.hint("merge"), ["strategy_id", "date"], "left")
    return grid.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in LEG_WEIGHTS})


def ledger(grid: DataFrame, fee: float = FEE, initial: float = INITIAL_BALANCE,
           eta: float = EMA_RATE, penalty: float = TURNOVER_PENALTY) -> DataFrame:
    """The per-decision ledger of each strategy.

    Adds ``p0, p1, pc`` (weights held before deciding; all cash at first),
    ``turnover, cost, net_return, equity, ema_sharpe, reward``.
    """
    w = Window.partitionBy("strategy_id").orderBy("date")
    df = grid.withColumns({
        "p0": F.lag("w0", 1, 0.0).over(w),
        "p1": F.lag("w1", 1, 0.0).over(w),
        "pc": F.lag("wc", 1, 1.0).over(w),
        "_i": F.row_number().over(w) - 1,
    })
    turnover = (F.abs(F.col("w0") - F.col("p0")) + F.abs(F.col("w1") - F.col("p1"))
                + F.abs(F.col("wc") - F.col("pc")))
    df = df.withColumn("turnover", turnover).withColumn("cost", F.lit(fee) * F.col("turnover"))
    df = df.withColumn("net_return",
                       F.col("w0") * F.col("r0") + F.col("w1") * F.col("r1")
                       + F.col("wc") * F.lit(0.0) - F.col("cost"))
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumns({
        "equity": F.lit(initial) * F.product(F.lit(1.0) + F.col("net_return")).over(cum),
        "_r2": F.col("net_return") * F.col("net_return"),
    })
    df = decayed_sums(df, [("net_return", "_sa", 1.0 - eta), ("_r2", "_sb", 1.0 - eta)],
                      ["strategy_id"], "_i")
    a = F.lit(eta) * F.col("_sa")
    b = F.lit(eta) * F.col("_sb")
    df = df.withColumn("ema_sharpe", a / F.sqrt(F.greatest(b - a * a, F.lit(VARIANCE_FLOOR))))
    df = df.withColumn("reward", F.lit(SHARPE_COEF) * F.col("ema_sharpe")
                       + F.lit(RETURN_COEF) * F.col("net_return")
                       - F.lit(penalty) * F.col("cost"))
    return df.drop("_i", "_r2", "_sa", "_sb")


LEDGER_COLUMNS = ["strategy_id", "universe_id", "date", "next_date", "turnover", "cost",
                  "net_return", "equity", "ema_sharpe", "reward"]


def equity_curve(ledger_rows: DataFrame, initial: float = INITIAL_BALANCE) -> DataFrame:
    """Opening balance on the first decision date, then equity after each step."""
    first = (ledger_rows.groupBy("strategy_id", "universe_id")
             .agg(F.min("date").alias("date"))
             .withColumn("value", F.lit(initial)))
    steps = ledger_rows.select("strategy_id", "universe_id", F.col("next_date").alias("date"),
                               F.col("equity").alias("value"))
    return first.unionByName(steps)


def buy_and_hold(split_rows: DataFrame, lookback: int = LOOKBACK,
                 initial: float = INITIAL_BALANCE) -> DataFrame:
    """Value of holding the first asset through the test split from row ``lookback``.

    Rows ``k = lookback .. T-1``; none when ``T <= lookback + 1``.
    """
    test = split_rows.where(F.col("split") == "test")
    t = F.count(F.lit(1)).over(Window.partitionBy("universe_id"))
    test = test.withColumn("_t", t).where((F.col("_t") >= lookback + 2) & (F.col("k") >= lookback))
    w = (Window.partitionBy("universe_id").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    base = F.first("a0_close").over(w)
    return test.select("universe_id", "date",
                       (F.lit(initial) * F.col("a0_close") / base).alias("value"))


def cost_report(ledger_rows: DataFrame, initial: float = INITIAL_BALANCE) -> DataFrame:
    """Per strategy, its turnover, the fees paid and what they took from its return."""
    before = F.lag("equity", 1, initial).over(Window.partitionBy("strategy_id").orderBy("date"))
    totals = (ledger_rows.withColumn("_fee", F.col("cost") * before).groupBy("strategy_id", "universe_id")
              .agg(F.count(F.lit(1)).alias("n_steps"), F.sum("turnover").alias("total_turnover"),
                   F.sum("_fee").alias("fees_paid"),
                   (F.product(1 + F.col("net_return") + F.col("cost")) - 1).alias("gross_return"),
                   (F.product(1 + F.col("net_return")) - 1).alias("cumulative_return")))
    return totals.withColumn("fee_drag", F.col("gross_return") - F.col("cumulative_return"))


def with_benchmark(equity: DataFrame, bench: DataFrame) -> DataFrame:
    """Strategy equity and its universe's buy-and-hold value on common dates; both are merged, as both grow."""
    return equity.join(bench.withColumnRenamed("value", "bench_value").hint("merge"), ["universe_id", "date"])


def best_fixed_mix(decisions: DataFrame, parts: int = 10, fee: float = FEE, eta: float = EMA_RATE,
                   penalty: float = TURNOVER_PENALTY) -> DataFrame:
    """Per universe, the constant weights with the highest total reward on train decision rows.

    Candidates are all mixes of multiples of ``1 / parts``.  A constant mix
    trades once, on its first row.  Its return is then a weighted sum of the
    two legs' returns, so the running sums that its reward needs are weighted
    sums of five that all mixes share: one pass gives the totals of every mix.
    Returns ``universe_id, w0, w1, cash, train_reward``; totals equal to nine
    decimals go to the larger cash, then to the larger ``w0``.
    """
    order = Window.partitionBy("universe_id").orderBy("date")
    rows = (decisions.where("split = 'train'").select("universe_id", "date", "r0", "r1")
            .withColumns({"_i": F.row_number().over(order) - 1, "_r0": F.first("r0").over(order), "_r1": F.first("r1").over(order),
                          "_r00": F.col("r0") * F.col("r0"), "_r01": F.col("r0") * F.col("r1"), "_r11": F.col("r1") * F.col("r1")}))
    sums = [("r0", "_s0"), ("r1", "_s1"), ("_r00", "_s00"), ("_r01", "_s01"), ("_r11", "_s11")]
    rows = decayed_sums(rows, [(value, out, 1.0 - eta) for value, out in sums], ["universe_id"], "_i")
    mixes = F.array(*[F.struct(F.lit(i / parts).alias("w0"), F.lit(j / parts).alias("w1"), F.lit((parts - i - j) / parts).alias("cash"))
                      for i in range(parts + 1) for j in range(parts + 1 - i)])
    rows = rows.select("*", F.inline(mixes))
    w0, w1 = F.col("w0"), F.col("w1")
    opening = F.lit(fee) * (w0 + w1 + (1 - F.col("cash")))
    cost = F.when(F.col("_i") == 0, opening).otherwise(0.0)
    left = F.pow(F.lit(1.0 - eta), F.col("_i"))
    mean = F.lit(eta) * (w0 * F.col("_s0") + w1 * F.col("_s1") - opening * left)
    first = w0 * F.col("_r0") + w1 * F.col("_r1")
    square = F.lit(eta) * (w0 * w0 * F.col("_s00") + 2 * w0 * w1 * F.col("_s01") + w1 * w1 * F.col("_s11")
                           + left * opening * (opening - 2 * first))
    reward = (F.lit(SHARPE_COEF) * mean / F.sqrt(F.greatest(square - mean * mean, F.lit(VARIANCE_FLOOR)))
              + F.lit(RETURN_COEF) * (w0 * F.col("r0") + w1 * F.col("r1") - cost) - F.lit(penalty) * cost)
    totals = rows.withColumn("_reward", reward).groupBy("universe_id", "w0", "w1", "cash").agg(F.sum("_reward").alias("train_reward"))
    best = F.max_by(F.struct("w0", "w1", "cash", "train_reward"), F.struct(F.round("train_reward", 9), "cash", "w0"))
    return totals.groupBy("universe_id").agg(best.alias("best")).select("universe_id", "best.*")


def fixed_mix_ledger(mixes: DataFrame, decisions: DataFrame) -> DataFrame:
    """The test ledger of one constant mix a universe; ``strategy_id`` is the universe."""
    test = decisions.where("split = 'test'").select("universe_id", "date", "next_date", "r0", "r1")
    held = mixes.select("universe_id", F.col("universe_id").alias("strategy_id"), "w0", "w1", F.col("cash").alias("wc"))
    return ledger(test.join(held, "universe_id"))
