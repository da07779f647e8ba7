"""Approximate distinct counts that stay exact where counts are small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_count_estimate(df: DataFrame, key: str, value: str, out_col: str,
                            rsd: float = 0.02, exact_below: int = 400) -> DataFrame:
    """Distinct ``value`` count per ``key``: HyperLogLog++, exact when small.

    Every key first gets a HyperLogLog++ estimate, a fixed-size sketch merged
    map-side, so a key holding a large share of the rows costs one sketch.
    Keys whose estimate is below ``exact_below`` (far above any count the
    sketch could misjudge into it) are then counted exactly from distinct
    (key, value) pairs.  A semi-join drops the rows of all other keys; where
    it shuffles, adaptive execution splits the keys that hold many rows.
    """
    estimates = df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias("__est"))
    small = estimates.where(F.col("__est") < exact_below).select(key)
    exact = (df.select(key, value).join(small, key, "left_semi")
             .groupBy(key).agg(F.count_distinct(value).alias("__exact")))
    result = (estimates.join(exact, key, "left")
              .select(key, F.coalesce("__exact", "__est").cast("long").alias(out_col)))
    return result
