"""Bars as they were known at the time, against today's revised bars.

A backtest on revised bars sees values that nobody had on the day.  For each
bar this module finds the close and the momentum that were known a fixed time
after its date.  Most bars land at once, so the last ten known bars are mostly
the last ten that landed in time; a bar that landed late can only matter for
the few rows after it, and is joined to those alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.indicators import MOMENTUM_LAG, momentum_col
from candlewick.session import materialize
from candlewick.sources.bars import clean_bars, no_null_values

#: Hours after the start of a day (UTC) at which its bar is looked at.
KNOWN_AFTER_HOURS = 48


def _deadline(date: str, hours: int) -> Column:
    """Microseconds since 1970 at which the bars known for ``date`` are fixed."""
    return (F.unix_date(date).cast("long") * 24 + hours) * 3_600_000_000


def known_and_final(landed: DataFrame, hours: int = KNOWN_AFTER_HOURS, lag: int = MOMENTUM_LAG) -> DataFrame:
    """Per final bar its close and momentum as known ``hours`` after its date began, and as they are now.

    ``known_close`` is null where the bar itself had not landed by then,
    ``known_momentum`` also where fewer than ``lag`` earlier bars had.
    """
    versions = materialize(landed.where(no_null_values()).select("symbol", "date", "close", "seq", F.unix_micros("fetched_at").alias("landed")), "versions")
    first = versions.groupBy("symbol", "date").agg(F.min("landed").alias("landed"))
    order = Window.partitionBy("symbol").orderBy("date")
    in_time = F.col("landed") <= _deadline("date", hours)
    # How many bars of the symbol that landed in time lie before each bar.
    placed = materialize(first.withColumns({"in_time": in_time, "place": F.sum(in_time.cast("long")).over(order) - in_time.cast("long")}), "first-landings")
    known = placed.where("in_time").withColumn("earlier", F.collect_list("date").over(order.rowsBetween(-lag, -1)))
    # With ``lag`` bars landed in time in between, a late one is no longer among the last.
    late = (placed.where("not in_time").select("symbol", F.col("date").alias("late"), F.col("landed").alias("late_landed"),
                                               F.explode(F.expr(f"sequence(place, place + {lag - 1})")).alias("place")))
    added = (known.select("symbol", "date", "place").join(late, ["symbol", "place"]).where(F.col("late_landed") <= _deadline("date", hours))
             .groupBy("symbol", "date").agg(F.collect_set("late").alias("late")))
    base = F.try_element_at(F.sort_array(F.concat("earlier", F.coalesce("late", F.array().cast("array<date>"))), asc=False), F.lit(lag))
    wanted = known.join(added, ["symbol", "date"], "left").select("symbol", "date", base.alias("base"))

    def close_at(day: str, name: str) -> DataFrame:
        """The close of ``day`` by its latest version at the deadline of ``date``."""
        seen = versions.select("symbol", F.col("date").alias(day), "close", "seq", "landed")
        rows = wanted.select("symbol", "date", *({day} - {"date"})).join(seen, ["symbol", day]).where(F.col("landed") <= _deadline("date", hours))
        return rows.groupBy("symbol", "date").agg(F.max_by("close", F.struct("landed", "seq")).alias(name))

    final = clean_bars(landed).withColumn("final_momentum", momentum_col())
    return (final.join(close_at("date", "known_close"), ["symbol", "date"], "left").join(close_at("base", "_base"), ["symbol", "date"], "left")
            .select("symbol", "date", "known_close", F.col("close").alias("final_close"),
                    (F.try_divide("known_close", "_base") - 1).alias("known_momentum"), "final_momentum"))
