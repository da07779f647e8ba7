"""Payout ledgers of a recycling firm's collection points.

``outcome`` is the itemised ledger (many payouts a day per point) and
``outcome_o`` the once-a-day ledger.  The jobs total, reconcile, number,
deduplicate and profile them.  Totals are always aggregated before a join,
so the join sees one row per point-day and a busy point costs no more than
its number of days.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.functions.dates import utc_date
from relata.operators.monthly import by_month, merge_months, read_months
from relata.operators.numbering import dense_numbers
from relata.session import job_dir
from relata.sources.tables import read_back, read_table, write_table

ONCE = "once a day"
MORE = "more than once a day"
BOTH = "both"
NO_MATCH = "No match"


# --- totals -----------------------------------------------------------------

def itemised_totals(itemised: DataFrame) -> DataFrame:
    """Exact total and row count of each (point, date); NULL point is a group."""
    return itemised.groupBy("point", "date").agg(
        F.sum("out").alias("total"), F.count(F.lit(1)).alias("payouts"))


def daily_itemised_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of the itemised payouts of each point and day, with row counts."""
    return itemised_totals(read_table(spark, data_dir, "outcome")).select(
        "point", "date", F.col("total").cast("decimal(29,4)").alias("total"), "payouts")


DAILY_ITEMISED_TOTALS_SQL = """
SELECT point, date, CAST(sum(out) AS DECIMAL(29,4)) AS total, count(*) AS payouts
FROM outcome GROUP BY point, date
"""


# --- reconciliation ----------------------------------------------------------

def _leader(daily_amount: Column, total: Column) -> Column:
    return (F.when(daily_amount > total, F.lit(ONCE))
            .when(daily_amount < total, F.lit(MORE))
            .otherwise(F.lit(BOTH)))


def reconcile(daily: DataFrame, itemised: DataFrame) -> DataFrame:
    """Compare each once-a-day row with the itemised total of its point-day.

    One row per daily row plus one per total no daily row matched.  NULL
    keys never match.  ``point`` is -1 and ``text`` 'No match' when a side is
    missing; ``date`` comes from the itemised side only.  Unordered.
    """
    return reconcile_totals(daily, itemised_totals(itemised))


def reconcile_totals(daily: DataFrame, totals: DataFrame, keep_key: bool = False) -> DataFrame:
    """:func:`reconcile` for itemised totals already computed per point-day.

    With ``keep_key`` the result also carries ``k_point`` and ``k_date``, the
    point-day the row belongs to, so a caller can replace a point-day's rows.
    """
    totals = totals.select(
        F.col("point").alias("t_point"), F.col("date").alias("t_date"),
        "total", F.lit(True).alias("t_seen"))
    days = daily.select(F.col("point").alias("d_point"), F.col("date").alias("d_date"),
                        F.col("out").alias("d_out"), F.lit(True).alias("d_seen"))
    joined = days.join(totals, (F.col("d_point") == F.col("t_point"))
                       & (F.col("d_date") == F.col("t_date")), "full")
    matched = F.col("d_seen").isNotNull() & F.col("t_seen").isNotNull()
    text = (F.when(~matched | F.col("d_out").isNull() | F.col("total").isNull(), F.lit(NO_MATCH))
            .otherwise(_leader(F.col("d_out"), F.col("total"))))
    keys = [F.coalesce("d_point", "t_point").alias("k_point"),
            F.coalesce("d_date", "t_date").alias("k_date")] if keep_key else []
    return joined.select(
        F.when(matched, F.col("d_point")).otherwise(F.lit(-1)).cast("int").alias("point"),
        F.col("t_date").alias("date"),
        text.alias("text"), *keys)


def payout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the ledger that paid more for each point and day, newest first."""
    rows = reconcile(read_table(spark, data_dir, "outcome_o"),
                     read_table(spark, data_dir, "outcome"))
    return rows.orderBy(F.col("date").desc_nulls_last())


PAYOUT_RECONCILIATION_SQL = """
WITH t AS (SELECT point, date, sum(out) AS total FROM outcome GROUP BY point, date),
j AS (
  SELECT d.point AS d_point, d.out AS d_out, d.date AS d_date,
         t.date AS t_date, t.total AS total
  FROM outcome_o d FULL OUTER JOIN t ON d.point = t.point AND d.date = t.date
)
SELECT CAST(CASE WHEN d_date IS NOT NULL AND t_date IS NOT NULL THEN d_point ELSE -1 END AS INTEGER) AS point,
       t_date AS date,
       CASE WHEN d_date IS NULL OR t_date IS NULL OR d_out IS NULL OR total IS NULL THEN 'No match'
            WHEN d_out > total THEN 'once a day'
            WHEN d_out < total THEN 'more than once a day'
            ELSE 'both' END AS text
FROM j ORDER BY date DESC NULLS LAST
"""


def reconcile_as_zero(daily: DataFrame, itemised: DataFrame) -> DataFrame:
    """Reconciliation where a missing side or NULL amount counts as zero paid.

    Itemised rows without a point are ignored; each daily row gives a row.
    """
    totals = (itemised.where(F.col("point").isNotNull())
              .groupBy("point", "date")
              .agg(F.sum(F.coalesce(F.col("out"), F.lit(0))).alias("total"))
              .select(F.col("point").alias("t_point"), F.col("date").alias("t_date"), "total"))
    days = daily.select(F.col("point").alias("d_point"), F.col("date").alias("d_date"),
                        F.coalesce(F.col("out"), F.lit(0)).alias("d_out"))
    joined = days.join(totals, (F.col("d_point") == F.col("t_point"))
                       & (F.col("d_date") == F.col("t_date")), "full")
    daily_amount = F.coalesce(F.col("d_out"), F.lit(0))
    total = F.coalesce(F.col("total"), F.lit(0))
    return joined.select(
        F.coalesce(F.col("d_point"), F.col("t_point")).cast("int").alias("point"),
        F.coalesce(F.col("d_date"), F.col("t_date")).alias("date"),
        _leader(daily_amount, total).alias("text"))


def payout_reconciliation_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledgers counting a missing side or NULL amount as zero."""
    rows = reconcile_as_zero(read_table(spark, data_dir, "outcome_o"),
                             read_table(spark, data_dir, "outcome"))
    return rows.orderBy(F.col("date").desc())


PAYOUT_RECONCILIATION_ZERO_SQL = """
WITH t AS (SELECT point, date, sum(coalesce(out, 0)) AS total
           FROM outcome WHERE point IS NOT NULL GROUP BY point, date),
d AS (SELECT point, date, coalesce(out, 0) AS out FROM outcome_o)
SELECT CAST(coalesce(d.point, t.point) AS INTEGER) AS point,
       coalesce(d.date, t.date) AS date,
       CASE WHEN coalesce(d.out, 0) > coalesce(t.total, 0) THEN 'once a day'
            WHEN coalesce(d.out, 0) < coalesce(t.total, 0) THEN 'more than once a day'
            ELSE 'both' END AS text
FROM d FULL OUTER JOIN t ON d.point = t.point AND d.date = t.date
ORDER BY date DESC
"""


def leader_counts(daily: DataFrame, itemised: DataFrame) -> DataFrame:
    """Per point, how many reconciled days each ledger led, tied or lacked.

    Only rows where both sides met count (point not -1), so this is an
    inner join of the daily rows with the itemised totals.
    """
    totals = itemised_totals(itemised).select(
        F.col("point").alias("t_point"), F.col("date").alias("t_date"), "total")
    days = daily.select(F.col("point").alias("d_point"), F.col("date").alias("d_date"),
                        F.col("out").alias("d_out"))
    joined = days.join(totals, (F.col("d_point") == F.col("t_point"))
                       & (F.col("d_date") == F.col("t_date")), "inner")
    text = (F.when(F.col("d_out").isNull() | F.col("total").isNull(), F.lit(NO_MATCH))
            .otherwise(_leader(F.col("d_out"), F.col("total"))))
    rows = joined.select(F.col("d_point").cast("int").alias("point"), text.alias("text")) \
        .where(F.col("point") != -1)
    return rows.groupBy("point").agg(
        F.count_if(F.col("text") == ONCE).alias("once_a_day"),
        F.count_if(F.col("text") == MORE).alias("more_than_once"),
        F.count_if(F.col("text") == BOTH).alias("both"),
        F.count_if(F.col("text") == NO_MATCH).alias("no_match"))


def point_leader_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per point the days each ledger paid more, as reconciled."""
    return leader_counts(read_table(spark, data_dir, "outcome_o"),
                         read_table(spark, data_dir, "outcome"))


POINT_LEADER_COUNTS_SQL = f"""
WITH r AS ({PAYOUT_RECONCILIATION_SQL.replace('ORDER BY date DESC NULLS LAST', '')})
SELECT point,
       count(*) FILTER (WHERE text = 'once a day') AS once_a_day,
       count(*) FILTER (WHERE text = 'more than once a day') AS more_than_once,
       count(*) FILTER (WHERE text = 'both') AS both,
       count(*) FILTER (WHERE text = 'No match') AS no_match
FROM r WHERE point != -1 GROUP BY point
"""


# --- keys, copies and numbering -----------------------------------------------

def dedupe_by_code(itemised: DataFrame) -> DataFrame:
    """One row per payout code; rows sharing a code are re-sent copies."""
    return itemised.dropDuplicates(["code"])


def dedupe_itemised_payouts(spark: SparkSession, data_dir: str,
                            out_path: str | None = None) -> DataFrame:
    """Write the itemised ledger without re-sent copies and read it back."""
    path = out_path or job_dir(spark, "dedupe_itemised_payouts")
    cols = ["code", "point", "date", "out", "recorded_at"]
    write_table(dedupe_by_code(read_table(spark, data_dir, "outcome").select(*cols)), path)
    return read_back(spark, path).select(*cols)


DEDUPE_ITEMISED_PAYOUTS_SQL = """
SELECT DISTINCT ON (code) code, point, date, out, recorded_at FROM outcome
"""


def number_payouts(itemised: DataFrame) -> DataFrame:
    """Number every row 1..n: date descending, point (NULL first), code, recorded_at."""
    order = [F.col("date").desc(), F.col("point").asc_nulls_first(),
             F.col("code").asc(), F.col("recorded_at").asc()]
    return dense_numbers(itemised.select("code", "point", "date", "out", "recorded_at"),
                         order, "row_no")


def global_payout_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the whole itemised ledger 1..n in a fixed order."""
    return number_payouts(read_table(spark, data_dir, "outcome")).select(
        "row_no", "code", "point", "date", "out")


GLOBAL_PAYOUT_NUMBERING_SQL = """
SELECT row_number() OVER (ORDER BY date DESC, point ASC NULLS FIRST, code, recorded_at) AS row_no,
       code, point, date, out
FROM outcome
"""


def daily_key_report(daily: DataFrame) -> DataFrame:
    """Point-days reported twice or more, with rows and distinct versions."""
    whole = daily.groupBy("point", "date", "out", "recorded_at").agg(F.count(F.lit(1)).alias("n"))
    return (whole.groupBy("point", "date")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") >= 2))


def audit_daily_ledger_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-days the once-a-day ledger holds more than once: copies or corrections."""
    return daily_key_report(read_table(spark, data_dir, "outcome_o")).select(
        "point", "date", "copies", "versions")


AUDIT_DAILY_LEDGER_KEY_SQL = """
WITH w AS (SELECT point, date, out, recorded_at, count(*) AS n
           FROM outcome_o GROUP BY ALL)
SELECT point, date, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM w GROUP BY point, date HAVING sum(n) >= 2
"""


# --- lateness, sketches ---------------------------------------------------------

def lateness(itemised: DataFrame) -> DataFrame:
    """Per point: rows, rows entered after their business day, largest delay."""
    entered = utc_date("recorded_at")
    delay = F.datediff(entered, F.col("date"))
    return itemised.groupBy("point").agg(
        F.count(F.lit(1)).alias("payouts"),
        F.count_if(delay > 0).alias("late"),
        F.max(F.when(delay > 0, delay)).cast("int").alias("max_delay_days"))


def late_payout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per point the payouts entered after their business day (UTC)."""
    return lateness(read_table(spark, data_dir, "outcome"))


LATE_PAYOUT_COUNTS_SQL = """
WITH r AS (SELECT point, datediff('day', date, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE)) AS delay
           FROM outcome)
SELECT point, count(*) AS payouts, count(*) FILTER (WHERE delay > 0) AS late,
       CAST(max(CASE WHEN delay > 0 THEN delay END) AS INTEGER) AS max_delay_days
FROM r GROUP BY point
"""


def approx_active_days_per_point(spark: SparkSession, data_dir: str,
                                 rsd: float = 0.01) -> DataFrame:
    """Estimate each point's number of distinct payout days (HyperLogLog++)."""
    itemised = read_table(spark, data_dir, "outcome")
    return (itemised.where(F.col("point").isNotNull())
            .groupBy("point").agg(F.approx_count_distinct("date", rsd).alias("active_days")))


def approx_payout_quantiles(spark: SparkSession, data_dir: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Estimate each point's median and 90th percentile payout.

    ``percentile_approx`` keeps a mergeable sketch per point, so a point with
    a large share of the rows is combined map-side like any aggregate; the
    rank error is at most ``1/accuracy`` of the point's row count.
    """
    itemised = read_table(spark, data_dir, "outcome").where(
        F.col("point").isNotNull() & F.col("out").isNotNull())
    q = F.percentile_approx("out", [0.5, 0.9], accuracy)
    return (itemised.groupBy("point").agg(F.count("out").alias("payouts"), q.alias("q"))
            .select("point", "payouts",
                    F.col("q")[0].cast("decimal(19,4)").alias("p50"),
                    F.col("q")[1].cast("decimal(19,4)").alias("p90")))


# --- keyed once-a-day ledger ----------------------------------------------------------

DAILY_LEDGER_SCHEMA = "point int, date date, out decimal(19,4), recorded_at timestamp"


def latest_reports(daily: DataFrame) -> DataFrame:
    """One row per (point, date): latest ``recorded_at``, then largest ``out``.

    The maximum of the struct (recorded_at, out) orders NULL ``out`` lowest,
    so this is a plain aggregation with map-side combining, no window.
    """
    best = daily.groupBy("point", "date").agg(F.max(F.struct("recorded_at", "out")).alias("w"))
    return best.select("point", "date", F.col("w.out").alias("out"), F.col("w.recorded_at").alias("recorded_at"))


def merge_daily_reports(batch: DataFrame, table_path: str) -> None:
    """Merge arriving once-a-day reports into a table keyed by (point, date).

    Reports may arrive in any order and repeatedly: each point-day keeps the
    one :func:`latest_reports` picks.  See :mod:`relata.operators.monthly`.
    """
    keys = ["date", "point"]
    merge_months(latest_reports(batch), table_path, DAILY_LEDGER_SCHEMA, keys, uuid.uuid4().hex,
                 lambda logged: by_month(latest_reports(logged), keys))


def read_daily_ledger(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed once-a-day ledger as stored."""
    return read_months(spark, table_path, DAILY_LEDGER_SCHEMA)


def daily_ledger_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the once-a-day reports into a keyed ledger and read it back.

    The history is merged first, then the reports of the last month in which
    any were recorded, as a monthly run would.
    """
    path = table_path or job_dir(spark, "daily_ledger_upsert") + "/outcome_o"
    reports = read_table(spark, data_dir, "outcome_o")
    last_month = reports.select(F.date_trunc("month", F.max("recorded_at"))).first()[0]
    is_new = F.coalesce(F.col("recorded_at") >= F.lit(last_month), F.lit(False))
    merge_daily_reports(reports.where(~is_new), path)
    merge_daily_reports(reports.where(is_new), path)
    return read_daily_ledger(spark, path)


DAILY_LEDGER_UPSERT_SQL = """
SELECT point, date, out, recorded_at FROM (
  SELECT point, date, out, recorded_at,
         row_number() OVER (PARTITION BY point, date ORDER BY recorded_at DESC, out DESC NULLS LAST) AS k
  FROM outcome_o) WHERE k = 1
"""


# --- forecast ---------------------------------------------------------------------------

def weekday_forecast(itemised: DataFrame, horizon: int = 7, weeks: int = 8) -> DataFrame:
    """Forecast each point's daily itemised total for the days after the ledger.

    A seasonal average: for each point and weekday, the mean daily total over
    the last ``weeks`` weeks of the ledger, a day without payouts counting as
    zero.  Each point gets one row per day of the ``horizon`` after the last
    ledger date.  Everything is grouping on (point, weekday); the future days
    are generated per point, not by a product of two tables.
    """
    days = weeks * 7
    last = itemised.select(F.max("date")).scalar()
    known = itemised.where(F.col("point").isNotNull())
    recent = (known.where(F.col("date") > F.date_sub(last, days))
              .groupBy("point", F.dayofweek("date").alias("weekday"))
              .agg(F.sum(F.coalesce(F.col("out"), F.lit(0))).alias("s")))
    future = (known.select("point").distinct()
              .select("point", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon)))
                      .alias("date"))
              .withColumn("weekday", F.dayofweek("date")))
    mean = F.coalesce(F.col("s"), F.lit(0)) / F.lit(weeks)
    return (future.join(recent, ["point", "weekday"], "left")
            .select("point", "date", mean.cast("decimal(29,4)").alias("forecast_total")))


def payout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each point's itemised payout total for the next seven days."""
    return weekday_forecast(read_table(spark, data_dir, "outcome"))


# --- monthly view -------------------------------------------------------------------------

def monthly_totals(itemised: DataFrame) -> DataFrame:
    """Per point and month: exact total, row count and change from the prior month.

    The window runs over monthly aggregates, at most one row per point and
    month, so even the busiest point's window is small.
    """
    months = (itemised.where(F.col("point").isNotNull())
              .groupBy("point", F.date_format("date", "yyyy-MM").alias("month"))
              .agg(F.sum("out").alias("total"), F.count(F.lit(1)).alias("payouts")))
    previous = F.lag("total").over(Window.partitionBy("point").orderBy("month"))
    return months.select("point", "month", F.col("total").cast("decimal(29,4)").alias("total"), "payouts",
                         (F.col("total") - previous).alias("change"))


def point_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly itemised totals per collection point with month-over-month change."""
    return monthly_totals(read_table(spark, data_dir, "outcome"))


POINT_MONTHLY_TOTALS_SQL = """
WITH m AS (SELECT point, strftime(date, '%Y-%m') AS month, sum(out) AS total, count(*) AS payouts
           FROM outcome WHERE point IS NOT NULL GROUP BY ALL)
SELECT point, month, CAST(total AS DECIMAL(29,4)) AS total, payouts,
       CAST(total - lag(total) OVER (PARTITION BY point ORDER BY month) AS DECIMAL(30,4)) AS change
FROM m
"""


def payout_profile(itemised: DataFrame) -> DataFrame:
    """Per point: first and last payout day, exact active days, total and daily mean."""
    known = itemised.where(F.col("point").isNotNull())
    profile = known.groupBy("point").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.count_distinct("date").alias("active_days"),
        F.sum("out").alias("total"), F.count(F.lit(1)).alias("payouts"))
    return profile.select("point", "first_day", "last_day", "active_days",
                          F.col("total").cast("decimal(29,4)").alias("total"), "payouts",
                          (F.col("total").cast("double") / F.col("active_days").cast("double"))
                          .alias("daily_average"))


def point_payout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each collection point's active span, active days and payout totals."""
    return payout_profile(read_table(spark, data_dir, "outcome"))


POINT_PAYOUT_PROFILE_SQL = """
SELECT point, min(date) AS first_day, max(date) AS last_day, count(DISTINCT date) AS active_days,
       CAST(sum(out) AS DECIMAL(29,4)) AS total, count(*) AS payouts,
       CAST(sum(out) AS DOUBLE) / count(DISTINCT date) AS daily_average
FROM outcome WHERE point IS NOT NULL GROUP BY point
"""


def weekday_anomalies(itemised: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Point-days whose total departs from the point's weekday norm.

    Daily totals (NULL amounts as zero; rows without a point left out) are
    compared with the mean and sample standard deviation of the same point's
    totals on the same weekday; a day more than ``threshold`` deviations away
    is reported with its exact total and its score (deviations from the
    norm, to three places).  Norms are one row per point and weekday, so
    the join back is small on one side and the busiest point costs no more
    than its number of days.
    """
    days = (itemised.where(F.col("point").isNotNull())
            .groupBy("point", "date").agg(F.sum(F.coalesce(F.col("out"), F.lit(0))).alias("total"))
            .withColumn("weekday", F.dayofweek("date"))
            .withColumn("amount", F.col("total").cast("double")))
    norms = days.groupBy("point", "weekday").agg(F.avg("amount").alias("mean"),
                                                  F.stddev_samp("amount").alias("stddev"))
    spread = F.col("stddev") > 0
    scored = days.join(norms, ["point", "weekday"]).withColumn(
        "score", F.when(spread, (F.col("amount") - F.col("mean")) / F.col("stddev")))
    # The score is rounded to three places: it ranks and explains the flag,
    # and floating sums in any order agree on it.
    return scored.where((F.col("stddev") > 0) & (F.abs(F.col("score")) > threshold)).select(
        "point", "date", F.col("total").cast("decimal(29,4)").alias("total"),
        F.round("score", 3).alias("score"))


def payout_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-days whose itemised total is over three deviations from the weekday norm."""
    return weekday_anomalies(read_table(spark, data_dir, "outcome"))


PAYOUT_ANOMALIES_SQL = """
WITH d AS (SELECT point, date, sum(coalesce(out, 0)) AS total, dayofweek(date) AS wd
           FROM outcome WHERE point IS NOT NULL GROUP BY point, date),
n AS (SELECT point, wd, avg(CAST(total AS DOUBLE)) AS mean, stddev_samp(CAST(total AS DOUBLE)) AS stddev
      FROM d GROUP BY point, wd)
SELECT d.point, d.date, CAST(d.total AS DECIMAL(29,4)) AS total,
       round((CAST(d.total AS DOUBLE) - n.mean) / n.stddev, 3) AS score
FROM d JOIN n ON d.point = n.point AND d.wd = n.wd
WHERE n.stddev > 0 AND abs((CAST(d.total AS DOUBLE) - n.mean) / n.stddev) > 3
"""


def restate_months(payouts: DataFrame) -> DataFrame:
    """Each point's monthly total as known when the month closed, and as known now.

    A month closes as the next one begins, in UTC.  Rows with the same code
    are one payout; a NULL amount adds nothing.
    """
    once = payouts.groupBy("code").agg(*[F.any_value(c).alias(c) for c in ("point", "date", "out", "recorded_at")])
    month = F.trunc("date", "month").alias("month")
    marked = once.select("point", month, "out", (utc_date("recorded_at") >= F.add_months(F.trunc("date", "month"), 1)).alias("late"))
    zero = F.lit(0).cast("decimal(29,4)")
    return marked.groupBy("point", "month").agg(
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("out"))), zero).alias("closed_total"),
        F.coalesce(F.sum("out"), zero).alias("current_total"), F.count_if("late").alias("late_payouts"))


def month_end_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far late entries changed each point's monthly total after the month had closed."""
    return restate_months(read_table(spark, data_dir, "outcome"))


MONTH_END_RESTATEMENTS_SQL = """
WITH o AS (SELECT DISTINCT ON (code) point, date_trunc('month', date)::DATE AS month, out,
                  recorded_at::TIMESTAMP >= date_trunc('month', date) + INTERVAL 1 MONTH AS late FROM outcome)
SELECT point, month, coalesce(sum(out) FILTER (WHERE NOT late), 0)::DECIMAL(29, 4) AS closed_total,
       coalesce(sum(out), 0)::DECIMAL(29, 4) AS current_total, count(*) FILTER (WHERE late) AS late_payouts
FROM o GROUP BY point, month
"""
