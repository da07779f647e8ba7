"""Payout ledgers as streams: running daily totals and a live reconciliation."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.monthly import merge_months, newest_by_key, read_months
from relata.plans.ledgers import reconcile_totals
from relata.session import job_dir
from relata.sources.tables import table_path
from relata.streaming.common import file_stream

ITEMISED_SCHEMA = "code long, point int, date date, out decimal(19,4), recorded_at timestamp"
DAILY_SCHEMA = "point int, date date, out decimal(19,4), recorded_at timestamp"

TOTALS_SCHEMA = "point int, date date, total decimal(29,4), payouts long"
RECON_SCHEMA = "point int, date date, text string, k_point int, k_date date"


def run_totals_stream(spark: SparkSession, source: str, out_dir: str,
                      files_per_batch: int | None = None) -> None:
    """Stream itemised payouts into per-point daily totals until caught up.

    Totals are a stateful streaming aggregation in update mode; each batch's
    changed point-days replace those in the table ``out_dir/totals``.  State
    is kept for every point-day, so payouts count however late they arrive.
    ``out_dir/checkpoint`` records progress, so running again continues where
    the last run stopped.
    """
    rows = file_stream(spark, source, ITEMISED_SCHEMA, files_per_batch)
    totals = rows.groupBy("point", "date").agg(
        F.sum("out").cast("decimal(29,4)").alias("total"), F.count(F.lit(1)).alias("payouts"))
    keys = ["date", "point"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_months(batch, f"{out_dir}/totals", TOTALS_SCHEMA, keys, f"{batch_id:012}",
                     lambda logged: newest_by_key(logged, keys))

    query = (totals.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current per-point daily totals kept by :func:`run_totals_stream`."""
    return read_months(spark, f"{out_dir}/totals", TOTALS_SCHEMA)


def payout_totals_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep daily itemised totals current while payouts stream in."""
    out_dir = out_dir or job_dir(spark, "payout_totals_stream")
    run_totals_stream(spark, table_path(data_dir, "outcome"), out_dir)
    return read_totals(spark, out_dir)


def run_reconciliation_stream(spark: SparkSession, itemised_source: str, daily_source: str,
                              out_dir: str,
                              files_per_batch: int | None = None) -> None:
    """Reconcile both ledgers continuously as their rows stream in.

    Both streams are unioned into one stateful aggregation with a row per
    point-day: the itemised total, the number of payouts and the list of
    once-a-day amounts (one, or a few where a day was reported again).  Each
    batch reconciles the point-days it changed and replaces their rows in the
    table ``out_dir/reconciliation``.
    """
    itemised = file_stream(spark, itemised_source, ITEMISED_SCHEMA, files_per_batch).select(
        "point", "date", F.col("out").alias("paid"), F.lit(1).alias("payout"),
        F.lit(None).cast("struct<out:decimal(19,4)>").alias("day"))
    daily = file_stream(spark, daily_source, DAILY_SCHEMA, files_per_batch).select(
        "point", "date", F.lit(None).cast("decimal(19,4)").alias("paid"), F.lit(0).alias("payout"),
        F.struct("out").alias("day"))
    point_days = itemised.unionByName(daily).groupBy("point", "date").agg(
        F.sum("paid").alias("total"), F.sum("payout").alias("payouts"), F.collect_list("day").alias("days"))
    keys = ["k_date", "k_point"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        days = batch.select("point", "date", F.explode("days").alias("day")).select("point", "date", "day.out")
        # Writing in ranges takes two passes; without the stored rows each would run the stateful aggregation again.
        changed = reconcile_totals(days, batch.where("payouts > 0"), keep_key=True).persist(StorageLevel.DISK_ONLY)
        try:
            merge_months(changed, f"{out_dir}/reconciliation", RECON_SCHEMA, keys, f"{batch_id:012}",
                         lambda logged: newest_by_key(logged, keys))
        finally:
            changed.unpersist()

    query = (point_days.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_reconciliation(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current reconciliation kept by :func:`run_reconciliation_stream`."""
    return read_months(spark, f"{out_dir}/reconciliation", RECON_SCHEMA).select("point", "date", "text")


def reconciliation_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reconcile the daily and itemised ledgers continuously."""
    out_dir = out_dir or job_dir(spark, "reconciliation_stream")
    run_reconciliation_stream(spark, table_path(data_dir, "outcome"), table_path(data_dir, "outcome_o"),
                              out_dir)
    return read_reconciliation(spark, out_dir)
