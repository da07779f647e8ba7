"""Loading raw batches into declared tables.

Three loading disciplines: a quarantine split (bad rows aside with their
reasons, good rows loaded), an all-or-nothing validated load (every declared
rule is audited over the whole batch and nothing is written unless all pass),
and an append that continues the stored identities.  Audited rows are the
rows written: conversions are deterministic functions of immutable inputs,
and the quarantine split is checkpointed before it is divided.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.dates import iso_date
from relata.operators import audits
from relata.operators.checked_loads import load_checked, load_clean
from relata.operators.numbering import dense_numbers
from relata.plans.equipment import DEVICES, EMPLOYEES, LAB_DEVICES, LABS, MAKERS, PERIODS, REGISTRY_LINKS
from relata.plans.library import (BOOK_COLUMNS, BOOK_WIDTHS, BOOKS, GENRE_WIDTHS, GENRES, LOAN_COLUMNS,
                                  LOANS, READER_COLUMNS, READER_WIDTHS, READERS, loan_reference_flags)
from relata.plans.sql import iso_sql, width_sql
from relata.session import job_dir, shared_dir
from relata.sources.tables import read_back, read_table, write_table

LOAN_REASONS = ["bad_out_date", "bad_return_date", "date_order", "unknown_book",
                "unknown_reader", "duplicate_key"]


def _stable_run(data_dir: str) -> str:
    # The same input folder maps to the same output folder, so a rerun
    # after a stop overwrites what the stopped run began.
    return hashlib.sha1(data_dir.encode()).hexdigest()[:16]


# --- quarantine split ----------------------------------------------------------

def loan_local_reasons(loans: DataFrame, books: DataFrame, readers: DataFrame) -> DataFrame:
    """Loans with converted dates and the reasons that depend on the row alone.

    In order: bad_out_date, bad_return_date, date_order, unknown_book,
    unknown_reader.  The reference tables are reduced to distinct ids first.
    """
    flagged = loan_reference_flags(loans, books, readers)
    out_d, ret_d = iso_date("out_date"), iso_date("return_date")
    reasons = F.array_compact(F.array(
        F.when(out_d.isNull(), F.lit("bad_out_date")),
        F.when(ret_d.isNull(), F.lit("bad_return_date")),
        F.when(ret_d <= out_d, F.lit("date_order")),
        F.when(~F.col("has_book"), F.lit("unknown_book")),
        F.when(~F.col("has_reader"), F.lit("unknown_reader"))))
    return flagged.select("book_id", "reader_id", out_d.alias("out_date"), ret_d.alias("return_date"),
                          reasons.alias("reasons"))


def classify_loans(loans: DataFrame, books: DataFrame, readers: DataFrame) -> DataFrame:
    """Every loan row with converted dates and its ordered list of reasons.

    An empty list means the row is accepted.
    """
    return mark_repeated_loans(loan_local_reasons(loans, books, readers))


def mark_repeated_loans(loans: DataFrame) -> DataFrame:
    """Add the reason ``duplicate_key`` to loans whose (book, reader) pair repeats.

    Rows are counted per pair and the counts joined back, so a hot pair is
    combined map-side rather than gathered into one window.
    """
    counted = audits.with_key_count(loans, ["book_id", "reader_id"])
    reasons = F.when(F.col("__key_rows") >= 2, F.array_append("reasons", F.lit("duplicate_key"))) \
        .otherwise(F.col("reasons"))
    return counted.select("book_id", "reader_id", "out_date", "return_date", reasons.alias("reasons"))


def split_loans(classified: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write accepted rows and quarantined rows (with reasons) to two tables.

    The classification is checkpointed first, so both writes read the same
    materialised rows: none is lost and none lands in both tables.
    """
    shared_dir(classified.sparkSession)
    frozen = classified.checkpoint(eager=True)
    write_table(frozen.where(F.size("reasons") == 0).drop("reasons"), accepted_path)
    write_table(frozen.where(F.size("reasons") > 0), quarantine_path)


def read_split_loans(spark: SparkSession, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Both tables of :func:`split_loans` together, accepted rows with empty reasons."""
    accepted = read_back(spark, accepted_path).withColumn("reasons", F.array().cast("array<string>"))
    return accepted.unionByName(read_back(spark, quarantine_path))


def quarantine_bad_loans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split raw loans into an accepted table and a quarantine table.

    Returns both tables as read back, accepted rows with empty reasons.
    """
    base = out_dir or job_dir(spark, "quarantine_bad_loans")
    classified = classify_loans(*[read_table(spark, data_dir, n) for n in ("loans", "books", "readers")])
    split_loans(classified, f"{base}/loans", f"{base}/loans_quarantine")
    return read_split_loans(spark, f"{base}/loans", f"{base}/loans_quarantine")


QUARANTINE_BAD_LOANS_SQL = f"""
WITH c AS (
  SELECT book_id, reader_id, {iso_sql('out_date')} AS o, {iso_sql('return_date')} AS r,
         EXISTS (SELECT 1 FROM books b WHERE b.id = l.book_id) AS hb,
         EXISTS (SELECT 1 FROM readers x WHERE x.id = l.reader_id) AS hr,
         count(*) OVER (PARTITION BY book_id, reader_id) AS n
  FROM loans l)
SELECT book_id, reader_id, o AS out_date, r AS return_date,
       list_filter([CASE WHEN o IS NULL THEN 'bad_out_date' END,
                    CASE WHEN r IS NULL THEN 'bad_return_date' END,
                    CASE WHEN r <= o THEN 'date_order' END,
                    CASE WHEN NOT hb THEN 'unknown_book' END,
                    CASE WHEN NOT hr THEN 'unknown_reader' END,
                    CASE WHEN n >= 2 THEN 'duplicate_key' END], lambda x: x IS NOT NULL) AS reasons
FROM c
"""


# --- all-or-nothing validated load ------------------------------------------------

LIBRARY = (GENRES, BOOKS, READERS, LOANS)


def validated_load(genres: DataFrame, books: DataFrame, readers: DataFrame, loans: DataFrame,
                   target: str) -> DataFrame:
    """Load the four tables into ``target`` only if every declared rule holds."""
    tables = {"genres": genres, "books": books, "readers": readers, "loans": loans}
    return load_checked(tables, LIBRARY, target)


def library_validated_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Validate the raw library batches and load them all or not at all."""
    target = target or job_dir(spark, "library_validated_load", _stable_run(data_dir))
    tables = [read_table(spark, data_dir, n) for n in ("genres", "books", "readers", "loans")]
    return validated_load(*tables, target).select("table_name", "rule", "violations", "loaded")


# --- append with continuing identities -------------------------------------------------

def append_with_identity(batch: DataFrame, table_path: str, id_col: str,
                         order: list[Column], seed: int = 1, step: int = 1) -> DataFrame:
    """Append ``batch`` to the stored table, numbering it after the stored ids.

    New ids are ``M + step, M + 2*step, ...`` where ``M`` is the largest
    stored id (an empty table starts at ``seed``), assigned in ``order`` by
    the distributed dense numbering.  Stored rows are left as they are (the
    write appends new files).  Returns the appended rows as read back.
    """
    spark = batch.sparkSession
    stored = read_back(spark, table_path)
    largest = stored.select(F.max(id_col)).first()[0]
    start = seed if largest is None else largest + step
    numbered = dense_numbers(batch, order, id_col, start=start, step=step)
    columns = stored.columns
    appended = numbered.select(*columns)
    write_table(appended, table_path, mode="append")
    return read_back(spark, table_path).where(F.col(id_col) >= start)


# --- everything usable --------------------------------------------------------------------

def library_clean_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load every usable row of the raw library batches, quarantining bad rows and those that depend on them."""
    target = target or job_dir(spark, "library_clean_load", _stable_run(data_dir))
    return load_clean({spec.name: read_table(spark, data_dir, spec.name) for spec in LIBRARY}, LIBRARY, target)


def _nulls_sql(cols: list[str]) -> str:
    return " OR ".join(f"{c} IS NULL" for c in cols)


LIBRARY_VALIDATED_LOAD_SQL = f"""
WITH
g AS (SELECT *, count(*) OVER (PARTITION BY id) AS k FROM genres),
gc AS (SELECT count(*) FILTER (WHERE id IS NULL OR genre IS NULL) AS not_null,
              count(*) FILTER (WHERE len({width_sql(GENRE_WIDTHS)}) > 0) AS width,
              count(*) FILTER (WHERE id IS NULL OR k >= 2) AS primary_key FROM g),
b AS (SELECT *, count(*) OVER (PARTITION BY id) AS k, count(*) OVER (PARTITION BY isbn) AS ki,
             {iso_sql('publish_date')} AS pd,
             EXISTS (SELECT 1 FROM genres x WHERE x.id = books.genre_id) AS known FROM books),
bc AS (SELECT count(*) FILTER (WHERE publish_date IS NOT NULL AND pd IS NULL) AS conversion,
              count(*) FILTER (WHERE {_nulls_sql(BOOK_COLUMNS)}) AS not_null,
              count(*) FILTER (WHERE len({width_sql(BOOK_WIDTHS)}) > 0) AS width,
              count(*) FILTER (WHERE id IS NULL OR k >= 2) AS primary_key,
              count(*) FILTER (WHERE ki >= 2) AS uniq,
              count(*) FILTER (WHERE genre_id IS NOT NULL AND NOT known) AS foreign_key,
              count(*) FILTER (WHERE NOT (year(pd) > 1950 AND inflows > 0)) AS chk FROM b),
r AS (SELECT *, count(*) OVER (PARTITION BY id) AS k, {iso_sql('birth_date')} AS bd FROM readers),
rc AS (SELECT count(*) FILTER (WHERE birth_date IS NOT NULL AND bd IS NULL) AS conversion,
              count(*) FILTER (WHERE {_nulls_sql(READER_COLUMNS)}) AS not_null,
              count(*) FILTER (WHERE len({width_sql(READER_WIDTHS)}) > 0) AS width,
              count(*) FILTER (WHERE id IS NULL OR k >= 2) AS primary_key FROM r),
l AS (SELECT *, count(*) OVER (PARTITION BY book_id, reader_id) AS k,
             {iso_sql('out_date')} AS od, {iso_sql('return_date')} AS rd,
             EXISTS (SELECT 1 FROM books x WHERE x.id = loans.book_id) AS hb,
             EXISTS (SELECT 1 FROM readers x WHERE x.id = loans.reader_id) AS hr FROM loans),
lc AS (SELECT count(*) FILTER (WHERE (out_date IS NOT NULL AND od IS NULL)
                                 OR (return_date IS NOT NULL AND rd IS NULL)) AS conversion,
              count(*) FILTER (WHERE {_nulls_sql(LOAN_COLUMNS)}) AS not_null,
              count(*) FILTER (WHERE book_id IS NULL OR reader_id IS NULL OR k >= 2) AS primary_key,
              count(*) FILTER (WHERE NOT hb OR NOT hr) AS foreign_key FROM l),
report AS (
  SELECT 'genres' AS table_name, 'not_null' AS rule, not_null AS violations FROM gc
  UNION ALL SELECT 'genres', 'width', width FROM gc
  UNION ALL SELECT 'genres', 'primary_key', primary_key FROM gc
  UNION ALL SELECT 'books', 'conversion', conversion FROM bc
  UNION ALL SELECT 'books', 'not_null', not_null FROM bc
  UNION ALL SELECT 'books', 'width', width FROM bc
  UNION ALL SELECT 'books', 'primary_key', primary_key FROM bc
  UNION ALL SELECT 'books', 'unique', uniq FROM bc
  UNION ALL SELECT 'books', 'foreign_key', foreign_key FROM bc
  UNION ALL SELECT 'books', 'check', chk FROM bc
  UNION ALL SELECT 'readers', 'conversion', conversion FROM rc
  UNION ALL SELECT 'readers', 'not_null', not_null FROM rc
  UNION ALL SELECT 'readers', 'width', width FROM rc
  UNION ALL SELECT 'readers', 'primary_key', primary_key FROM rc
  UNION ALL SELECT 'loans', 'conversion', conversion FROM lc
  UNION ALL SELECT 'loans', 'not_null', not_null FROM lc
  UNION ALL SELECT 'loans', 'primary_key', primary_key FROM lc
  UNION ALL SELECT 'loans', 'foreign_key', foreign_key FROM lc)
SELECT table_name, rule, violations, (SELECT sum(violations) FROM report) = 0 AS loaded FROM report
"""


# --- equipment load ----------------------------------------------------------------------

def validated_equipment_load(devices: DataFrame, placements: DataFrame, target: str) -> DataFrame:
    """Load devices and lab placements into ``target`` only if every declared rule holds."""
    return load_checked({"devices": devices, "lab_devices": placements}, (DEVICES, LAB_DEVICES), target)


def equipment_validated_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Validate the equipment tables and load them all or not at all."""
    target = target or job_dir(spark, "equipment_validated_load", _stable_run(data_dir))
    return validated_equipment_load(read_table(spark, data_dir, "devices"),
                                    read_table(spark, data_dir, "lab_devices"), target).select(
        "table_name", "rule", "violations", "loaded")


def equipment_registry_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load makers, labs, employees and lab periods, each only if its rules hold, and check the links to them."""
    target = target or job_dir(spark, "equipment_registry_load", _stable_run(data_dir))
    specs = (MAKERS, LABS, EMPLOYEES, PERIODS)
    tables = {spec.name: read_table(spark, data_dir, spec.name) for spec in (*specs, *REGISTRY_LINKS)}
    return load_checked(tables, specs, target, together=False, links=REGISTRY_LINKS) \
        .withColumnRenamed("loaded", "accepted")


_MAKER_WIDTHS, _EMPLOYEE_WIDTHS = list(MAKERS.widths), list(EMPLOYEES.widths)
EQUIPMENT_REGISTRY_LOAD_SQL = f"""
WITH report AS (
  SELECT 'makers' AS t, 'not_null' AS r, count(*) FILTER (WHERE {_nulls_sql(list(MAKERS.columns))}) AS v FROM makers
  UNION ALL SELECT 'makers', 'width', count(*) FILTER (WHERE len({width_sql(_MAKER_WIDTHS)}) > 0) FROM makers
  UNION ALL SELECT 'makers', 'primary_key', count(*) FROM makers
            WHERE name IS NULL OR name IN (SELECT name FROM makers GROUP BY name HAVING count(*) > 1)
  UNION ALL SELECT 'labs', 'not_null', count(*) FILTER (WHERE lab_id IS NULL OR name IS NULL) FROM labs
  UNION ALL SELECT 'labs', 'width', count(*) FILTER (WHERE len({width_sql(list(LABS.widths))}) > 0) FROM labs
  UNION ALL SELECT 'labs', 'primary_key', count(*) FROM labs
            WHERE lab_id IS NULL OR lab_id IN (SELECT lab_id FROM labs GROUP BY lab_id HAVING count(*) > 1)
  UNION ALL SELECT 'employees', 'not_null', count(*) FROM employees
            WHERE employee_id IS NULL OR position IS NULL OR first_name IS NULL OR last_name IS NULL
  UNION ALL SELECT 'employees', 'width', count(*) FILTER (WHERE len({width_sql(_EMPLOYEE_WIDTHS)}) > 0) FROM employees
  UNION ALL SELECT 'employees', 'primary_key', count(*) FROM employees WHERE employee_id IS NULL
            OR employee_id IN (SELECT employee_id FROM employees GROUP BY employee_id HAVING count(*) > 1)
  UNION ALL SELECT 'dates', 'not_null', count(*) FILTER (WHERE {_nulls_sql(list(PERIODS.columns))}) FROM dates
  UNION ALL SELECT 'dates', 'primary_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
            SELECT count(*) AS n FROM dates GROUP BY id, lab_id, employee_id
            HAVING count(*) > 1 OR id IS NULL OR lab_id IS NULL OR employee_id IS NULL)
  UNION ALL SELECT 'dates', 'foreign_key', count(*) FROM dates d
            WHERE (lab_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM labs l WHERE l.lab_id = d.lab_id))
            OR (employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = d.employee_id))
  UNION ALL SELECT 'dates', 'check', count(*) FROM dates WHERE return_date <= get_date
  UNION ALL SELECT 'devices', 'foreign_key', count(*) FROM devices d
            WHERE name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM makers m WHERE m.name = d.name)
  UNION ALL SELECT 'lab_devices', 'foreign_key', count(*) FROM lab_devices d
            WHERE lab_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM labs l WHERE l.lab_id = d.lab_id)),
sums AS (SELECT t, sum(v) = 0 AS ok FROM report GROUP BY t)
SELECT t AS table_name, r AS rule, v AS violations,
       CASE WHEN t IN ('devices', 'lab_devices') THEN NULL
            WHEN t = 'dates' THEN (SELECT bool_and(ok) FROM sums WHERE t IN ('labs', 'employees', 'dates'))
            ELSE (SELECT ok FROM sums WHERE sums.t = report.t) END AS accepted
FROM report
"""


def _judged_sql(table: str, columns: list[str], broken: str, orphaned: str) -> str:
    """DuckDB: the merged rows of a raw table, judged one by one."""
    return f"""
{table}_m AS (SELECT {', '.join(columns)}, count(*) AS times FROM {table} GROUP BY {', '.join(columns)}),
{table}_j AS (SELECT *, coalesce({broken}, false) AS broken, coalesce({orphaned}, false) AS orphaned FROM {table}_m m)"""


def _shared_sql(table: str, column: str) -> str:
    return (f"(m.{column} IS NULL AND (SELECT count(*) FROM {table}_m x WHERE x.{column} IS NULL) > 1 OR m.{column} IN "
            f"(SELECT {column} FROM {table}_m GROUP BY {column} HAVING count(*) > 1))")


def _bad_date_sql(column: str) -> str:
    return f"({column} IS NOT NULL AND {iso_sql(column)} IS NULL)"


_KEPT = "NOT broken AND NOT orphaned"
LIBRARY_CLEAN_LOAD_SQL = "WITH" + ",".join([
    _judged_sql("genres", ["id", "genre"], f"id IS NULL OR genre IS NULL OR len({width_sql(GENRE_WIDTHS)}) > 0 "
                f"OR {_shared_sql('genres', 'id')}", "false"),
    _judged_sql("books", BOOK_COLUMNS, f"{_nulls_sql(BOOK_COLUMNS)} OR {_bad_date_sql('publish_date')} "
                f"OR len({width_sql(BOOK_WIDTHS)}) > 0 OR {_shared_sql('books', 'id')} OR {_shared_sql('books', 'isbn')} "
                f"OR NOT (year({iso_sql('publish_date')}) > 1950 AND inflows > 0)",
                f"genre_id NOT IN (SELECT id FROM genres_j WHERE {_KEPT})"),
    _judged_sql("readers", READER_COLUMNS, f"{_nulls_sql(READER_COLUMNS)} OR {_bad_date_sql('birth_date')} "
                f"OR len({width_sql(READER_WIDTHS)}) > 0 OR {_shared_sql('readers', 'id')}", "false"),
    _judged_sql("loans", LOAN_COLUMNS, f"{_nulls_sql(LOAN_COLUMNS)} OR {_bad_date_sql('out_date')} "
                f"OR {_bad_date_sql('return_date')} OR (book_id, reader_id) IN "
                "(SELECT (book_id, reader_id) FROM loans_m GROUP BY book_id, reader_id HAVING count(*) > 1)",
                f"book_id NOT IN (SELECT id FROM books_j WHERE {_KEPT}) "
                f"OR reader_id NOT IN (SELECT id FROM readers_j WHERE {_KEPT})"),
]) + " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, CAST(sum(times) AS BIGINT) AS input_rows, CAST(sum(times - 1) AS BIGINT) AS copies,
       count(*) FILTER (WHERE broken) AS broken, count(*) FILTER (WHERE NOT broken AND orphaned) AS orphaned,
       count(*) FILTER (WHERE {_KEPT}) AS accepted FROM {t}_j""" for t in ("genres", "books", "readers", "loans"))
