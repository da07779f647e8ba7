"""Keyed tables that batches keep current, stored by month.

Every batch is first appended to a log, then the months it touches are
rebuilt from the log and replace their partitions of the table.  A batch that
stops halfway is in the log or not; repeating it gives the full table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.sources.tables import path_exists


def by_month(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's month and deal the rows out by ranges of month and ``keys``, of which the first is the date.

    Small months are written together, large ones split.
    """
    month = F.coalesce(F.date_format(keys[0], "yyyy-MM"), F.lit("none"))
    return rows.withColumn("month", month).repartitionByRange("month", *keys)


def _store(rows: DataFrame, path: str, parts: list[str]) -> None:
    """Replace only the partitions that ``rows`` holds."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def read_months(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table's current rows; none before its first batch."""
    if not path_exists(spark, f"{path}/table"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, month string").parquet(f"{path}/table").drop("month")


def merge_months(incoming: DataFrame, path: str, schema: str, keys: Sequence[str], batch: str,
                 current: Callable[[DataFrame], DataFrame]) -> None:
    """Log ``incoming`` as ``batch`` and rebuild the months it touches.

    ``current`` picks the rows in force from all logged ones, which carry
    their ``batch``, and deals them out :func:`by_month`.  Repeating a batch
    replaces what it logged.  The driver collects the names of the touched
    months only; rows without a date form a month of their own.
    """
    spark = incoming.sparkSession
    _store(by_month(incoming, keys).withColumn("batch", F.lit(batch)), f"{path}/log", ["batch", "month"])
    log = spark.read.schema(f"{schema}, batch string, month string").parquet(f"{path}/log")
    touched = [row["month"] for row in log.where(F.col("batch") == batch).select("month").distinct().collect()]
    _store(current(log.where(F.col("month").isin(touched)).drop("month")), f"{path}/table", ["month"])


def newest_by_key(logged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that the latest batch holding their ``keys`` gave them, dealt out :func:`by_month`.

    The ranges keep all versions of a row together, and sorting them by month
    serves the search for the newest as well as the writing.
    """
    newest_first = Window.partitionBy("month", *keys).orderBy(F.desc("batch"))
    return by_month(logged, keys).withColumn("place", F.rank().over(newest_first)).where("place = 1").drop("place", "batch")
