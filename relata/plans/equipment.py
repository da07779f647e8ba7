"""Laboratory equipment: devices and the labs that hold them.

A device is keyed by (serial number, name); a lab placement names a device by
that pair.  The declared rules are a key on each table, widths, an inventory
number starting with ``00`` and the placement-to-device link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import text_equal, tokens
from relata.operators import audits
from relata.operators.specs import Reference, TableSpec, conform, rule_flags
from relata.plans.sql import width_sql
from relata.session import job_dir
from relata.sources.tables import read_back, read_table, write_table

DEVICE_COLUMNS = ["serial_number", "name", "maker", "inventory_number", "image_binary",
                  "image_name", "parameters", "trade_mark", "type"]
LAB_DEVICE_COLUMNS = ["lab_id", "serial_number", "name"]
DEVICE_KEY = ["serial_number", "name"]
LAB_DEVICE_KEY = ["lab_id", "serial_number", "name"]

# Declared widths in table order: (column, limit, unit).
DEVICE_WIDTHS = [("name", 50, "utf16"), ("maker", 50, "utf16"), ("inventory_number", 18, "utf16"),
                 ("image_binary", 2000, "bytes"), ("image_name", 50, "utf16"),
                 ("parameters", 255, "utf16"), ("trade_mark", 50, "utf16"), ("type", 50, "utf16")]

INVENTORY_WIDTH = 18

# The declared device and placement tables.
DEVICES = TableSpec("devices", tuple(DEVICE_COLUMNS), tuple(DEVICE_KEY), tuple(DEVICE_WIDTHS),
                    padded=(("inventory_number", INVENTORY_WIDTH),),
                    check=lambda: F.substring("inventory_number", 1, 2) == "00")
LAB_DEVICES = TableSpec("lab_devices", tuple(LAB_DEVICE_COLUMNS), tuple(LAB_DEVICE_KEY),
                        references=(Reference(tuple(DEVICE_KEY), "devices", tuple(DEVICE_KEY)),))

# The declared registry of makers, labs, employees and the periods for which an employee has a lab.
MAKERS = TableSpec("makers", ("name", "adress", "phone_number"), ("name",),
                   (("name", 50, "utf16"), ("adress", 50, "utf16"), ("phone_number", 20, "utf16")),
                   padded=(("phone_number", 20),))
LABS = TableSpec("labs", ("lab_id", "name"), ("lab_id",), (("name", 50, "utf16"),))
EMPLOYEES = TableSpec("employees", ("employee_id", "position", "first_name", "middle_name", "last_name"), ("employee_id",),
                      (("position", 50, "utf16"), ("first_name", 50, "utf16"), ("middle_name", 50, "chars"),
                       ("last_name", 50, "utf16")), optional=("middle_name",))
PERIODS = TableSpec("dates", ("id", "lab_id", "employee_id", "return_date", "get_date"), ("id", "lab_id", "employee_id"),
                    references=(Reference(("lab_id",), "labs", ("lab_id",)),
                                Reference(("employee_id",), "employees", ("employee_id",))),
                    check=lambda: F.col("get_date") < F.col("return_date"))
# Links between stored tables and the registry; a device's name is looked up among the makers, as declared.
REGISTRY_LINKS = (TableSpec("devices", (), (), references=(Reference(("name",), "makers", ("name",)),)),
                  TableSpec("lab_devices", (), (), references=(Reference(("lab_id",), "labs", ("lab_id",)),)))


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def conform_device_rows(devices: DataFrame) -> DataFrame:
    """Pad inventory numbers with spaces to 18 characters; never cut longer ones."""
    return conform(devices, DEVICES)


def conform_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw device rows in their declared fixed-width form."""
    return conform_device_rows(_t(spark, data_dir, "devices"))


CONFORM_DEVICES_SQL = """
SELECT serial_number, name, maker,
       CASE WHEN length(inventory_number) < 18 THEN rpad(inventory_number, 18, ' ') ELSE inventory_number END
         AS inventory_number,
       image_binary, image_name, parameters, trade_mark, type
FROM devices
"""


def audit_device_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """(serial number, name) pairs held by more than one device row."""
    return audits.key_copies(_t(spark, data_dir, "devices"), DEVICE_KEY)


AUDIT_DEVICE_KEY_SQL = """
SELECT serial_number, name, count(*) AS copies FROM devices GROUP BY serial_number, name HAVING count(*) >= 2
"""


def audit_device_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device rows with text or an image wider than declared."""
    flagged = _t(spark, data_dir, "devices").select(
        "serial_number", "name", audits.too_wide(DEVICE_WIDTHS).alias("too_wide"))
    return flagged.where(F.size("too_wide") > 0)


AUDIT_DEVICE_WIDTHS_SQL = f"""
WITH f AS (SELECT serial_number, name, {width_sql(DEVICE_WIDTHS)} AS too_wide FROM devices)
SELECT serial_number, name, too_wide FROM f WHERE len(too_wide) > 0
"""


def inventory_breaks(devices: DataFrame) -> DataFrame:
    """Rows whose non-NULL inventory number does not start with ``00``."""
    inv = F.col("inventory_number")
    return devices.where(inv.isNotNull() & (F.substring(inv, 1, 2) != "00"))


def audit_inventory_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose inventory number does not start with 00."""
    return inventory_breaks(_t(spark, data_dir, "devices")).select(
        "serial_number", "name", "inventory_number")


AUDIT_INVENTORY_PATTERN_SQL = """
SELECT serial_number, name, inventory_number FROM devices
WHERE inventory_number IS NOT NULL AND substr(inventory_number, 1, 2) <> '00'
"""


def audit_lab_device_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab placements whose (serial number, name) matches no device."""
    return audits.orphans(_t(spark, data_dir, "lab_devices"), _t(spark, data_dir, "devices"),
                          DEVICE_KEY, DEVICE_KEY).select(*LAB_DEVICE_COLUMNS)


AUDIT_LAB_DEVICE_REFS_SQL = """
SELECT lab_id, serial_number, name FROM lab_devices l
WHERE serial_number IS NOT NULL AND name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM devices d WHERE d.serial_number = l.serial_number AND d.name = l.name)
"""


def devices_without_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that no lab placement references."""
    devices, placements = _t(spark, data_dir, "devices"), _t(spark, data_dir, "lab_devices")
    return (devices.select(*DEVICE_KEY).distinct()
            .join(placements.select(*DEVICE_KEY), DEVICE_KEY, "left_anti"))


DEVICES_WITHOUT_LAB_SQL = """
SELECT DISTINCT serial_number, name FROM devices d
WHERE NOT EXISTS (SELECT 1 FROM lab_devices l WHERE l.serial_number = d.serial_number AND l.name = d.name)
"""


def namesakes(devices: DataFrame) -> DataFrame:
    """Devices named after their trade mark, by the legacy database's text equality."""
    return (devices.where(text_equal("name", "trade_mark"))
            .select("name", "trade_mark").orderBy("name"))


def device_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices named after their trade mark, sorted by name."""
    return namesakes(_t(spark, data_dir, "devices"))


DEVICE_NAMESAKES_SQL = """
SELECT name, trade_mark FROM devices
WHERE lower(rtrim(name, ' ')) = lower(rtrim(trade_mark, ' ')) ORDER BY name
"""


def inventory_per_lab(placements: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct devices and device types per lab, through valid links only."""
    known = devices.select(*DEVICE_KEY, "type").distinct()
    linked = placements.select("lab_id", *DEVICE_KEY).join(known, DEVICE_KEY)
    return linked.groupBy("lab_id").agg(
        F.count_distinct("serial_number", "name").alias("devices"),
        F.count_distinct("type").alias("device_types"))


def lab_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lab's distinct devices and device types."""
    return inventory_per_lab(_t(spark, data_dir, "lab_devices"), _t(spark, data_dir, "devices"))


LAB_INVENTORY_SQL = """
SELECT l.lab_id, count(DISTINCT (d.serial_number, d.name)) AS devices, count(DISTINCT d.type) AS device_types
FROM lab_devices l JOIN devices d ON d.serial_number = l.serial_number AND d.name = l.name
GROUP BY l.lab_id
"""


def split_parameters(devices: DataFrame, delimiter: str = ";") -> DataFrame:
    """One row per part of the parameter text, empty parts kept."""
    return devices.select("serial_number", "name",
                          F.posexplode(tokens("parameters", delimiter)).alias("position", "part"))


def split_device_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every device's parameters at semicolons, one row per part."""
    return split_parameters(_t(spark, data_dir, "devices")).select(
        "serial_number", "name", F.col("position").cast("int"), "part")


SPLIT_DEVICE_PARAMETERS_SQL = """
SELECT serial_number, name, CAST(pos - 1 AS INTEGER) AS position, parts[pos] AS part
FROM (SELECT serial_number, name, string_split(parameters, ';') AS parts FROM devices
      WHERE parameters IS NOT NULL) s,
     range(1, len(parts) + 1) r(pos)
"""


# --- link audit report --------------------------------------------------------------

def link_audit(devices: DataFrame, placements: DataFrame) -> DataFrame:
    """Rule-by-rule violation counts for both tables, before linking them.

    Each table's declared rules come from its spec; row-local rules are
    flagged in the scan, key counts are aggregated and joined back, and one
    aggregation per table counts every rule's breaking rows.
    """
    inv = F.col("inventory_number")
    dev = rule_flags(devices, DEVICES, extra={"check": inv.isNotNull() & (F.substring(inv, 1, 2) != "00")})
    dev_counts = dev.agg(*[F.count_if(f"f_{r}").alias(r) for r in ("not_null", "width", "primary_key", "check")])

    known = devices.select(*DEVICE_KEY).distinct().withColumn("__linked", F.lit(True))
    linked = placements.join(known, DEVICE_KEY, "left")
    orphan = F.col("serial_number").isNotNull() & F.col("name").isNotNull() & F.col("__linked").isNull()
    lab = rule_flags(linked, LAB_DEVICES, extra={"foreign_key": orphan})
    lab_counts = lab.agg(*[F.count_if(f"f_{r}").alias(r) for r in ("not_null", "primary_key", "foreign_key")])

    dev_rows = dev_counts.select(F.explode(F.array(*[
        F.struct(F.lit("devices").alias("table_name"), F.lit(r).alias("rule"), F.col(r).alias("violations"))
        for r in ("not_null", "width", "primary_key", "check")])).alias("r"))
    lab_rows = lab_counts.select(F.explode(F.array(*[
        F.struct(F.lit("lab_devices").alias("table_name"), F.lit(r).alias("rule"), F.col(r).alias("violations"))
        for r in ("not_null", "primary_key", "foreign_key")])).alias("r"))
    rows = dev_rows.unionByName(lab_rows).select("r.*")
    dev_pk = dev_counts.select("primary_key").scalar()
    linkable = F.when((F.col("table_name") == "lab_devices") & (F.col("rule") == "foreign_key"),
                      (F.col("violations") == 0) & (dev_pk == 0))
    return rows.select("table_name", "rule", "violations", linkable.alias("linkable"))


def equipment_link_audit(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Audit the stored equipment tables and write the report as a table."""
    report = link_audit(_t(spark, data_dir, "devices"), _t(spark, data_dir, "lab_devices"))
    path = out_path or job_dir(spark, "equipment_link_audit")
    write_table(report, path)
    return read_back(spark, path)


EQUIPMENT_LINK_AUDIT_SQL = f"""
WITH d AS (
  SELECT *, count(*) OVER (PARTITION BY serial_number, name) AS k FROM devices),
dc AS (
  SELECT count(*) FILTER (WHERE serial_number IS NULL OR name IS NULL OR maker IS NULL
                           OR inventory_number IS NULL OR image_binary IS NULL OR image_name IS NULL
                           OR parameters IS NULL OR trade_mark IS NULL OR type IS NULL) AS not_null,
         count(*) FILTER (WHERE len({width_sql(DEVICE_WIDTHS)}) > 0) AS width,
         count(*) FILTER (WHERE serial_number IS NULL OR name IS NULL OR k >= 2) AS primary_key,
         count(*) FILTER (WHERE inventory_number IS NOT NULL AND substr(inventory_number, 1, 2) <> '00') AS chk
  FROM d),
l AS (
  SELECT *, count(*) OVER (PARTITION BY lab_id, serial_number, name) AS k,
         EXISTS (SELECT 1 FROM devices x WHERE x.serial_number = lab_devices.serial_number
                 AND x.name = lab_devices.name) AS linked
  FROM lab_devices),
lc AS (
  SELECT count(*) FILTER (WHERE lab_id IS NULL OR serial_number IS NULL OR name IS NULL) AS not_null,
         count(*) FILTER (WHERE lab_id IS NULL OR serial_number IS NULL OR name IS NULL OR k >= 2) AS primary_key,
         count(*) FILTER (WHERE serial_number IS NOT NULL AND name IS NOT NULL AND NOT linked) AS foreign_key
  FROM l)
SELECT 'devices' AS table_name, 'not_null' AS rule, not_null AS violations, CAST(NULL AS BOOLEAN) AS linkable FROM dc
UNION ALL SELECT 'devices', 'width', width, NULL FROM dc
UNION ALL SELECT 'devices', 'primary_key', primary_key, NULL FROM dc
UNION ALL SELECT 'devices', 'check', chk, NULL FROM dc
UNION ALL SELECT 'lab_devices', 'not_null', not_null, NULL FROM lc
UNION ALL SELECT 'lab_devices', 'primary_key', primary_key, NULL FROM lc
UNION ALL SELECT 'lab_devices', 'foreign_key', foreign_key,
                 foreign_key = 0 AND (SELECT primary_key FROM dc) = 0 FROM lc
"""


EQUIPMENT_VALIDATED_LOAD_SQL = f"""
WITH r AS ({EQUIPMENT_LINK_AUDIT_SQL})
SELECT table_name, rule, violations, (SELECT sum(violations) FROM r) = 0 AS loaded FROM r
"""
