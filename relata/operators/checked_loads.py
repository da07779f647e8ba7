"""Loads that hold raw tables against their declared rules.

Tables and rules come as :class:`~relata.operators.specs.TableSpec`, parents
before the tables that refer to them.  :func:`load_checked` refuses whole
tables; :func:`load_clean` takes every usable row and sets the others aside.
Both write to fixed paths and overwrite them, so a rerun after a stop leaves
the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.functions.dates import is_bad_date_text
from relata.operators.audits import null_columns, too_wide
from relata.operators.specs import TableSpec, conform
from relata.session import shared_dir
from relata.sources.tables import read_back, write_table


def _named(rule: str, broken: Column) -> Column:
    """The list of broken rules ``broken`` with ``rule`` added where a condition holds."""
    return F.when(broken, F.array_union("broken", F.array(F.lit(rule)))).otherwise(F.col("broken"))


def _row_rules(spec: TableSpec) -> Column:
    """The rules a row breaks on its own: conversion, not_null, width and check."""
    flags = {}
    if spec.dates:
        flags["conversion"] = F.exists(F.array(*map(is_bad_date_text, spec.dates)), lambda bad: bad)
    required = [c for c in spec.columns if c not in spec.optional]
    if required:
        flags["not_null"] = F.size(null_columns(required)) > 0
    if spec.widths:
        flags["width"] = F.size(too_wide(spec.widths)) > 0
    if spec.check:
        flags["check"] = ~spec.check()
    names = [F.when(flag, F.lit(name)) for name, flag in flags.items()]
    return F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")


def _mark_shared(rows: DataFrame, rule: str, keys: Sequence[str]) -> DataFrame:
    """Name ``rule`` where other rows have the same ``keys``, NULLs being equal.

    Only repeated keys are joined back; they are few, so the rows mostly stay
    where they are.
    """
    held = [f"__held_{i}" for i in range(len(keys))]
    repeated = rows.groupBy(*[F.col(k).alias(h) for k, h in zip(keys, held)]) \
        .agg((F.count("*") > 1).alias("__shared")).where("__shared")
    same = [F.col(k).eqNullSafe(F.col(h)) for k, h in zip(keys, held)]
    return rows.join(repeated, same, "left").withColumn("broken", _named(rule, F.col("__shared"))).drop(*held, "__shared")


def mark_references(rows: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Name ``foreign_key`` in ``broken`` where a reference finds no row of ``parents``."""
    for link in spec.references:
        held = [f"__held_{i}" for i in range(len(link.columns))]
        known = parents[link.parent].select(*[F.col(p).alias(h) for p, h in zip(link.parent_columns, held)]) \
            .distinct().withColumn("__known", F.lit(True))
        lost = F.col("__known").isNull() & (F.size(null_columns(link.columns)) == 0)
        rows = rows.join(known, [F.col(c) == F.col(h) for c, h in zip(link.columns, held)], "left") \
            .withColumn("broken", _named("foreign_key", lost)).drop(*held, "__known")
    return rows


def mark_rules(rows: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``keep`` and those of keys and references, with ``broken``: the rules each row breaks.

    References are left to :func:`mark_references`.  Rules on single rows are
    evaluated in the scan, so wide columns go no further unless kept.
    """
    linked = [c for link in spec.references for c in link.columns]
    marked = rows.select(*dict.fromkeys([*keep, *spec.key, *spec.unique, *linked]), _row_rules(spec).alias("broken"))
    if spec.key:
        marked = _mark_shared(marked, "primary_key", spec.key) \
            .withColumn("broken", _named("primary_key", F.size(null_columns(spec.key)) > 0))
    for column in spec.unique:
        marked = _mark_shared(marked, "unique", [column])
    return marked


def count_violations(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    """``(table_name, rule, violations)`` for every declared rule; a row counts once per rule."""
    report = None
    for spec in specs:
        marked = mark_references(mark_rules(tables[spec.name], spec), spec, tables)
        counts = marked.agg(*[F.count_if(F.array_contains("broken", rule)).alias(rule) for rule in spec.rules])
        rows = counts.select(F.explode(F.array(*[
            F.struct(F.lit(spec.name).alias("table_name"), F.lit(rule).alias("rule"), F.col(rule).alias("violations"))
            for rule in spec.rules])).alias("r")).select("r.*")
        report = rows if report is None else report.unionByName(rows)
    return report


def _write_whole(rows: DataFrame, path: str) -> None:
    """Write a table, read it back, and fail if a row is missing."""
    write_table(rows, path)
    written, expected = read_back(rows.sparkSession, path).count(), rows.count()
    if written != expected:
        raise RuntimeError(f"{path} holds {written} of {expected} rows")


def load_checked(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec], target: str, together: bool = True,
                 links: Sequence[TableSpec] = ()) -> DataFrame:
    """Load each table of ``specs`` into ``target`` only if its rules hold.

    With ``together`` one violation refuses all tables; otherwise it refuses
    its own table and those that refer to it.  ``links`` are counted in the
    report but neither loaded nor decisive.  Returns the stored report:
    ``(table_name, rule, violations, loaded)``, ``loaded`` NULL for ``links``.
    The few rows of the report decide on the driver.
    """
    report = count_violations(tables, [*specs, *links])
    counts = report.collect()
    refused = {r["table_name"] for r in counts if r["violations"] and r["table_name"] in {s.name for s in specs}}
    loaded: dict[str, bool] = {}
    for spec in specs:
        parents = all(loaded.get(link.parent, True) for link in spec.references)
        loaded[spec.name] = not refused if together else spec.name not in refused and parents
        if loaded[spec.name]:
            _write_whole(conform(tables[spec.name], spec), f"{target}/{spec.name}")
    spark = report.sparkSession
    rows = [(*r, loaded.get(r["table_name"])) for r in counts]
    write_table(spark.createDataFrame(rows, "table_name string, rule string, violations long, loaded boolean"),
                f"{target}/load_report")
    return read_back(spark, f"{target}/load_report")


def load_clean(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec], target: str) -> DataFrame:
    """Load every usable row of each table into ``target``, and the rest into quarantine.

    Rows equal in every column become one.  A row is broken if it breaks any
    rule of its own table, and orphaned if it is sound but refers to a row
    that was not loaded; so a bad parent takes its children along.  Accepted
    rows go to ``<target>/<table>`` in their declared types, the others to
    ``<target>/<table>_quarantine`` as they came, with the rules they break.
    Returns the stored report, one row per table: ``input_rows``, ``copies``
    (rows merged away), ``broken``, ``orphaned`` and ``accepted``.
    """
    spark = tables[specs[0].name].sparkSession
    shared_dir(spark)
    report = []
    for spec in specs:
        merged = tables[spec.name].groupBy(*spec.columns).agg(F.count("*").alias("times")).checkpoint()
        marked = mark_rules(merged, spec, [*spec.columns, "times"]).withColumn("sound", F.size("broken") == 0)
        stored = {link.parent: read_back(spark, f"{target}/{link.parent}") for link in spec.references}
        judged = mark_references(marked, spec, stored).checkpoint()
        accepted = F.size("broken") == 0
        write_table(conform(judged.where(accepted), spec), f"{target}/{spec.name}")
        write_table(judged.where(~accepted).drop("sound"), f"{target}/{spec.name}_quarantine")
        report.append((spec.name, *judged.agg(
            F.coalesce(F.sum("times"), F.lit(0)), F.coalesce(F.sum(F.col("times") - 1), F.lit(0)),
            F.count_if(~F.col("sound")), F.count_if(F.col("sound") & ~accepted), F.count_if(accepted)).first()))
    counts = "input_rows long, copies long, broken long, orphaned long, accepted long"
    write_table(spark.createDataFrame(report, f"table_name string, {counts}"), f"{target}/load_report")
    return read_back(spark, f"{target}/load_report")
