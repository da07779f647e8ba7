"""Data-quality audits for declared table rules.

Spark does not enforce keys, checks or widths on Parquet tables, so each rule
is a job that returns the rows or keys breaking it.  Key audits aggregate
before anything is joined, so a hot key is combined map-side instead of being
shipped row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.functions.text import width_without_trailing_spaces


def key_copies(df: DataFrame, keys: Sequence[str], count_col: str = "copies") -> DataFrame:
    """Keys held by two or more rows, with their row count.

    NULL key values group together, so a repeated NULL is reported too.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) >= 2))


def key_copies_and_variants(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repeated keys with ``copies`` (rows) and ``variants`` (distinct rows).

    Keys are counted on the narrow key columns first; only the rows of
    repeated keys (few, so adaptive execution can broadcast the key list)
    are then reduced to distinct whole rows, comparing every column exactly
    and NULL equal to NULL.  ``variants`` of 1 means exact copies only.
    """
    repeated = key_copies(df, keys, "copies")
    renamed = [f"__key_{i}" for i in range(len(keys))]
    listed = repeated.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)])
    rows = df.join(listed, [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)], "left_semi")
    whole = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    variants = whole.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]) \
        .agg(F.count(F.lit(1)).alias("variants"))
    joined = repeated.join(variants, [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)])
    return joined.select(*keys, "copies", "variants")


def rows_breaking_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Per-row flag after :func:`with_key_count`: key NULL or shared."""
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    return null_part | (F.col("__key_rows") >= 2)


def with_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach ``__key_rows``, the number of rows sharing each row's key.

    NULL-safe: rows whose keys are all NULL share one group.
    """
    renamed = [f"__key_{i}" for i in range(len(keys))]
    counts = df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]) \
        .agg(F.count(F.lit(1)).alias("__key_rows"))
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)]
    return df.join(counts, cond, "left").drop(*renamed)


def null_columns(cols: Sequence[str]) -> Column:
    """Names of the NULL columns among ``cols``, in that order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))


def too_wide(limits: Sequence[tuple[str, int, str]]) -> Column:
    """Names of the columns wider than their declared limit, in order.

    Each limit is ``(column, width, unit)`` with unit ``chars``, ``utf16`` or
    ``bytes``.  Text is measured without trailing spaces; NULL never breaks
    a limit.
    """
    flags = []
    for name, width, unit in limits:
        if unit == "bytes":
            size = F.octet_length(F.col(name))
        else:
            size = width_without_trailing_spaces(name, utf16=(unit == "utf16"))
        flags.append(F.when(size > width, F.lit(name)))
    return F.array_compact(F.array(*flags))


def orphans(child: DataFrame, parent: DataFrame, child_keys: Sequence[str],
            parent_keys: Sequence[str]) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row.

    A child row with any NULL key part is skipped, as a foreign key skips it.
    Parent keys are reduced to distinct values before the anti-join.
    """
    present = child
    for k in child_keys:
        present = present.where(F.col(k).isNotNull())
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_keys, child_keys)]).distinct()
    return present.join(parents, list(child_keys), "left_anti").select(*child.columns)
