"""Dense row numbers over a whole table without a single-partition window.

``row_number()`` over a window with no ``PARTITION BY`` moves every row into
one task.  Here the rows are range-partitioned on the order keys, sorted
inside each partition and checkpointed, so the partition boundaries are fixed
once; each row's number is then its position in its partition plus the number
of rows in all earlier partitions.  Only one row per partition reaches the
offset step, so nothing grows with the table on the driver or in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.session import shared_dir

_PART = "__relata_part"
_POS = "__relata_pos"
_TIE = "__relata_tie"


def dense_numbers(df: DataFrame, order: list[Column], out_col: str = "row_no",
                  start: int | Column = 1, num_partitions: int | None = None,
                  seed: int = 17, step: int = 1) -> DataFrame:
    """Add ``out_col`` numbering rows ``start, start+step, ...`` in ``order``.

    With the defaults this is a dense 1..n numbering; ``start`` and ``step``
    give identity columns declared with a seed and an increment.

    Rows tied on every order key take consecutive numbers in an arbitrary
    order.  A random last key lets the range partitioner split a hot group
    of tied rows across tasks; the checkpoint freezes that choice, so the
    numbers stay consistent however often the result is read.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(order) + [F.col(_TIE).asc()]
    ranged = (df.withColumn(_TIE, F.rand(seed))
              .repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    frozen = ranged.checkpoint(eager=True)
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    sizes = frozen.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__before"))
    first = start if isinstance(start, Column) else F.lit(start)
    # One row per partition: the broadcast side is bounded by the partition count.
    numbered = frozen.join(F.broadcast(offsets), _PART, "left")
    position = F.coalesce(F.col("__before"), F.lit(0)) + local
    return numbered.withColumn(
        out_col, (first + position * F.lit(step)).cast("long")
    ).drop(_PART, _POS, _TIE, "__before")
