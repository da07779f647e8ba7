"""Who answers for the laboratories' equipment, and when nobody does.

A period gives an employee a lab from ``get_date`` up to, not including,
``return_date``; without a return date it has no end.  Periods of ids that no
employee has are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.functions.text import rtrim_spaces
from relata.plans.equipment import DEVICE_KEY, inventory_per_lab
from relata.sources.tables import read_table


def _of_employees(periods: DataFrame, employees: DataFrame) -> DataFrame:
    return periods.where("get_date is not null").join(employees.select("employee_id"), "employee_id", "left_semi")


def placed_devices(placements: DataFrame, devices: DataFrame, labs: DataFrame, periods: DataFrame,
                   employees: DataFrame) -> DataFrame:
    """Every placed device with its lab's name and the employee who has the lab on the latest day.

    The latest day is the last ``get_date`` of all periods.  Of several
    employees the one who got the lab last answers for it, then the largest
    id.  Repeated rows count once; labs nobody has stay in.
    """
    day = periods.select(F.max("get_date")).scalar()
    holders = _of_employees(periods, employees).where(F.col("return_date").isNull() | (F.col("return_date") > day)) \
        .groupBy("lab_id").agg(F.max(F.struct("get_date", "employee_id")).alias("last"))
    known = devices.select(*DEVICE_KEY, rtrim_spaces("inventory_number").alias("inventory_number")).distinct()
    placed = placements.select("lab_id", *DEVICE_KEY).distinct().join(known, DEVICE_KEY)
    return (placed.join(labs.select("lab_id", F.col("name").alias("lab_name")), "lab_id", "left")
            .join(holders, "lab_id", "left")
            .select("lab_id", "lab_name", *DEVICE_KEY, "inventory_number", "last.employee_id",
                    F.col("last.get_date").alias("since")))


def stocktaking_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stocktaking list of all labs: each device, its place and who answers for it."""
    tables = [read_table(spark, data_dir, t) for t in ("lab_devices", "devices", "labs", "dates", "employees")]
    return placed_devices(*tables)


STOCKTAKING_LIST_SQL = """
WITH p AS (SELECT DISTINCT l.lab_id, l.serial_number, l.name, rtrim(d.inventory_number, ' ') AS inventory_number
           FROM lab_devices l JOIN devices d ON d.serial_number = l.serial_number AND d.name = l.name),
h AS (SELECT lab_id, employee_id, get_date, row_number() OVER (
          PARTITION BY lab_id ORDER BY get_date DESC, employee_id DESC) AS place FROM dates
      WHERE get_date IS NOT NULL AND employee_id IN (SELECT employee_id FROM employees)
        AND (return_date IS NULL OR return_date > (SELECT max(get_date) FROM dates)))
SELECT p.lab_id, labs.name AS lab_name, serial_number, p.name, inventory_number, employee_id, get_date AS since
FROM p LEFT JOIN labs ON labs.lab_id = p.lab_id LEFT JOIN h ON h.lab_id = p.lab_id AND place = 1
"""


def unattended_stretches(placements: DataFrame, devices: DataFrame, periods: DataFrame,
                         employees: DataFrame) -> DataFrame:
    """Per lab with devices the longest stretches of days on which nobody has it.

    The days run from the first to the last ``get_date`` of all valid periods.
    Periods are first reduced to one per lab and first day, so a lab's history
    is no longer than the calendar.
    """
    valid = _of_employees(periods, employees).where("return_date is null or return_date > get_date")
    held = valid.groupBy("lab_id", F.col("get_date").alias("start")).agg(
        F.max(F.coalesce("return_date", F.lit("9999-12-31").cast("date"))).alias("end"))
    audited = held.agg(F.min("start").alias("first"), F.date_add(F.max("start"), 1).alias("after"))
    inventory = inventory_per_lab(placements, devices).select("lab_id", "devices")
    # Two empty periods mark where a lab's audited days begin and end.
    edges = inventory.select("lab_id", F.explode(F.array(
        audited.select("first").scalar(), audited.select("after").scalar())).alias("start")).where("start is not null")
    so_far = Window.partitionBy("lab_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    days = held.unionByName(edges.withColumn("end", F.col("start"))).groupBy("lab_id", "start").agg(F.max("end").alias("end"))
    return (days.withColumn("free", F.max("end").over(so_far)).where("start > free").join(inventory, "lab_id")
            .select("lab_id", F.col("free").alias("first_day"), F.date_sub("start", 1).alias("last_day"), "devices"))


def unattended_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each lab's equipment had no employee answering for it."""
    return unattended_stretches(*[read_table(spark, data_dir, t) for t in ("lab_devices", "devices", "dates", "employees")])


UNATTENDED_EQUIPMENT_SQL = """
WITH v AS (SELECT DISTINCT lab_id, get_date, return_date FROM dates
           WHERE get_date IS NOT NULL AND (return_date IS NULL OR return_date > get_date)
             AND employee_id IN (SELECT employee_id FROM employees)),
i AS (SELECT l.lab_id, count(DISTINCT (d.serial_number, d.name)) AS devices
      FROM lab_devices l JOIN devices d ON d.serial_number = l.serial_number AND d.name = l.name GROUP BY l.lab_id),
a AS (SELECT CAST(unnest(generate_series(min(get_date), max(get_date), INTERVAL 1 DAY)) AS DATE) AS day FROM v),
f AS (SELECT lab_id, devices, day FROM i, a WHERE NOT EXISTS (
          SELECT 1 FROM v WHERE v.lab_id = i.lab_id AND get_date <= day AND (return_date IS NULL OR return_date > day))),
r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY lab_id ORDER BY day) AS INTEGER) AS run FROM f)
SELECT lab_id, min(day) AS first_day, max(day) AS last_day, devices FROM r GROUP BY lab_id, devices, run
"""
