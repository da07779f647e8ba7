"""Declared table schemas as data, and the conversion they imply.

A :class:`TableSpec` states what a loading database would declare for a
table: its columns in order, its key, width limits, which text columns hold
ISO dates, which integer columns are 0/1 flags, which text columns are fixed-width (padded
with spaces), which columns may be NULL or must be unique, the tables it
refers to, and a check.  :func:`conform` gives raw rows those declared types in
one projection; :mod:`relata.operators.checked_loads` applies the rules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.functions.dates import iso_date


@dataclass(frozen=True)
class Reference:
    """Columns that must name a row of a parent table, unless one of them is NULL."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """A declared table: columns, key, typed conversions and rules.

    ``check`` makes the condition that a raw row must not fail; NULL passes.
    """

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    widths: tuple[tuple[str, int, str], ...] = ()
    dates: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    padded: tuple[tuple[str, int], ...] = ()
    optional: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    check: Callable[[], Column] | None = None

    @property
    def rules(self) -> tuple[str, ...]:
        """The names of the rules this table declares."""
        declared = {"conversion": self.dates, "not_null": self.columns, "width": self.widths, "primary_key": self.key,
                    "unique": self.unique, "foreign_key": self.references, "check": self.check}
        return tuple(name for name, rule in declared.items() if rule)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows with the spec's declared types, in the spec's column order.

    Date columns become dates when the text is exactly ``YYYY-MM-DD`` naming
    a real day (else NULL); flag columns map 0 to false and any other value
    to true; padded columns get trailing spaces up to their width, while a
    longer value is kept whole, never cut.  Other columns pass unchanged.
    """
    pads = dict(spec.padded)
    out = []
    for c in spec.columns:
        col = F.col(c)
        if c in spec.dates:
            col = iso_date(c)
        elif c in spec.flags:
            col = F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(col != 0)
        elif c in pads:
            col = F.when(F.length(col) < pads[c], F.rpad(col, pads[c], " ")).otherwise(col)
        out.append(col.alias(c))
    return df.select(*out)


def rule_flags(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = (),
               extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per input row: key, ``keep`` columns and a flag per broken rule.

    The spec's own rules give ``f_conversion`` (a date text that does not
    convert), ``f_not_null`` (any NULL column), ``f_width`` (a value wider
    than declared) and ``f_primary_key`` (a NULL or shared key); ``extra``
    adds row-local flags by name.  Row-local flags are evaluated before the
    key count is joined back, so the join carries only keys and booleans.
    """
    from relata.operators.audits import rows_breaking_key, too_wide, with_key_count
    from relata.functions.dates import is_bad_date_text

    flags: dict[str, Column] = {}
    if spec.dates:
        bad = F.lit(False)
        for c in spec.dates:
            bad = bad | is_bad_date_text(c)
        flags["conversion"] = bad
    any_null = F.lit(False)
    for c in spec.columns:
        any_null = any_null | F.col(c).isNull()
    flags["not_null"] = any_null
    if spec.widths:
        flags["width"] = F.size(too_wide(list(spec.widths))) > 0
    flags.update(extra or {})
    narrow = df.select(*spec.key, *[c for c in keep if c not in spec.key],
                       *[v.alias(f"f_{k}") for k, v in flags.items()])
    keyed = with_key_count(narrow, list(spec.key))
    return keyed.withColumn("f_primary_key", rows_breaking_key(keyed, list(spec.key))).drop("__key_rows")
