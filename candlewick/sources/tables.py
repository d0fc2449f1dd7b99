"""Reading the stored tables of a data folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Only the
columns a job selects are read (Parquet column pruning) and filters on
them reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
