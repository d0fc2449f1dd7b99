"""Plan shape: no Python in the JVM-side operators, pushdown, partition keys."""

from __future__ import annotations

import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewick.operators import features as fx
from candlewick.operators import portfolio as px
from candlewick.operators import quality as qx
from candlewick.operators import scoring as sc
from candlewick.plans import queries as q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicators_stay_in_the_jvm(spark, sf001):
    text = plan(q.indicators(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text
    assert "Window" in text


def test_deviations_are_computed_once(spark, sf001):
    text = plan(q.rolling_correlation(spark, sf001))
    assert len(re.findall(r"stddev_samp\(a0_daily_return#\d+\) windowspecdefinition", text)) == 1
    assert len(re.findall(r"stddev_samp\(close#\d+\) windowspecdefinition", plan(q.indicators(spark, sf001)))) == 1


def test_date_and_symbol_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = q.filter_date_range(spark, sf001, "2025-01-01", "2025-06-30")
    text = plan(df)
    pushed = text.split("PushedFilters: ")[1].split("], ")[0]
    assert "GreaterThanOrEqual(date" in pushed and "LessThanOrEqual(date" in pushed
    df = q.filter_symbols(spark, sf001, ["AUR"])
    assert "In(symbol" in plan(df) or "EqualTo(symbol" in plan(df)


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(q.daily_return(spark, sf001))
    assert "batch_id" not in text.split("ReadSchema")[1].split("\n")[0]


def unpartitioned_windows(df):
    """Window definitions whose first item is a sort order instead of a partition key."""
    first = re.findall(r"windowspecdefinition\(([^,]*),", plan(df))
    assert first
    return [x for x in first if re.search(r" (ASC|DESC)\b|specifiedwindowframe", x)]


def ledger_steps(spark, root):
    """The ledger as a plan of its own, not as a scan of written rows."""
    return px.ledger(px.decision_grid(q.target_weights(spark, root), q.universes(spark, root), q.decisions(spark, root)))


def test_every_window_has_a_partition_key(spark, sf001):
    for df in (q.indicators(spark, sf001), ledger_steps(spark, sf001), q.run_reward_totals(spark, sf001)):
        assert not unpartitioned_windows(df)
    total = F.row_number().over(Window.orderBy("date"))
    assert unpartitioned_windows(q.load_bars(spark, sf001).withColumn("n", total))


def test_ledger_has_no_python(spark, sf001):
    text = plan(ledger_steps(spark, sf001))
    assert "Window" in text and "Python" not in text and "Pandas" not in text


def merged_on(df, *keys):
    side = r"\[" + ", ".join(rf"{k}#\d+" for k in keys) + r"\]"
    return re.search(f"SortMergeJoin {side}, {side}", plan(df))


def test_days_weights_and_windows_are_not_copied_to_every_task(spark, sf001):
    """They hold many times the bytes that the planner expects of them."""
    grid = px.decision_grid(q.target_weights(spark, sf001), q.universes(spark, sf001), q.decisions(spark, sf001))
    assert merged_on(grid, "universe_id", "date") and merged_on(grid, "strategy_id", "date")
    assert merged_on(q.aligned_rows(spark, sf001), "universe_id", "date")
    split = q.split_rows(spark, sf001)
    assert merged_on(sc.lookback_vectors(split, q.ledger_rows(spark, sf001, split)), "universe_id", "date")


def test_weight_checks_move_rows_once_before_they_combine_them(spark, sf001):
    checks = qx.validate_weights(q.target_weights(spark, sf001), fx.universe_legs(q.universes(spark, sf001)))
    text = plan(checks)
    assert "Expand" not in text
    assert len(re.findall(r"Exchange hashpartitioning\(strategy_id#\d+, date#\d+", text)) == 1
