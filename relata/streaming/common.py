"""Stream sources and per-batch log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from relata.sources.tables import path_exists


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def file_stream(spark: SparkSession, path: str, schema: StructType | str,
                files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, or over one file of a folder.

    New files appearing in the folder are picked up as they arrive; a single
    file is streamed through its folder with a name filter.
    """
    p, fs = _fs_path(spark, path)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def write_batch(df: DataFrame, log_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own partition, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")


def read_log(spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    """All rows of a per-batch log with their ``batch_id``; empty if none yet."""
    full = f"{schema}, batch_id long"
    # Partition columns are read from folder names; the schema fixes their types.
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(log_path)
