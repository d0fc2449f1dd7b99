"""Reports across exchanges: price premiums and date ranges still to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exchange_premium(usdt: DataFrame, krw: DataFrame) -> DataFrame:
    """How far each asset's KRW price stands from its USDT price at the day's implied rate.

    Both inputs hold ``symbol, date, close``.  The implied rate of a date is
    the median KRW/USDT ratio of all assets priced above zero on both sides.
    """
    both = (usdt.where("close > 0").select("symbol", "date", F.col("close").alias("usdt_close"))
            .join(krw.where("close > 0").select("symbol", "date", F.col("close").alias("krw_close")), ["symbol", "date"])
            .withColumn("ratio", F.col("krw_close") / F.col("usdt_close")))
    rates = both.groupBy("date").agg(F.median("ratio").alias("implied_rate"))
    return both.join(rates, "date").select("symbol", "date", "usdt_close", "krw_close", "implied_rate",
                                           (F.col("ratio") / F.col("implied_rate")).alias("premium_factor"))


def open_ranges(requests: DataFrame) -> DataFrame:
    """Runs of days that were requested from an exchange but never answered.

    A request asks for all days from ``from_date`` to ``to_date`` and is
    answered when its status is 200.  Requests are reduced to one row per
    pair and day before the runs are formed, so a pair with many retries is
    no burden.
    """
    pair = ["exchange", "pair"]
    asked = requests.where("from_date <= to_date").withColumn("day", F.explode(F.sequence("from_date", "to_date")))
    days = asked.groupBy(*pair, "day").agg(
        F.max(F.coalesce(F.col("status") == 200, F.lit(False))).alias("answered"),
        F.count(F.lit(1)).alias("asking"),
        F.count_if(F.col("day") == F.col("from_date")).alias("starting"),
        F.max("requested_at").alias("requested_at"))
    position = F.row_number().over(Window.partitionBy(*pair).orderBy("day"))
    runs = days.where("not answered").withColumn("run", F.date_sub("day", position))
    # A request touches a run on its own first day, or on the run's if it began before.
    return runs.groupBy(*pair, "run").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count(F.lit(1)).alias("days"),
        (F.sum("starting") + F.min_by(F.col("asking") - F.col("starting"), "day")).alias("attempts"),
        F.max("requested_at").alias("last_requested_at")).drop("run")
