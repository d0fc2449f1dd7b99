"""Positions in a sorted order, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import materialize


def with_rank(rows: DataFrame, order: list[Column], name: str = "rank", group: str | None = None) -> DataFrame:
    """Add the 1-based position of each row by ``order``, within ``group`` if given.

    Rows are dealt to tasks by range, numbered there, and shifted by the
    number of rows in the ranges before.  ``order`` must leave no ties.
    """
    order = [F.col(group), *order] if group else order
    dealt = materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    # One row per range: this window stays as small as the number of tasks.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
              .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = dealt.withColumn(name, within).join(shifts, "_range").withColumn(name, F.col(name) + F.col("_shift"))
    if group:
        first = placed.groupBy(group).agg(F.min(name).alias("_first"))
        placed = placed.join(first, group).withColumn(name, F.col(name) - F.col("_first") + 1)
    return placed.select(*rows.columns, name)
