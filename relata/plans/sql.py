"""DuckDB expressions that state the library's rules in SQL.

The reference SQL beside each job uses these, so a rule written once in
Spark (strict ISO dates, widths without trailing spaces, UTF-16 units, lists
of broken rules) is written once in SQL too.
"""

from __future__ import annotations

_ISO_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            "AND substr({c}, 1, 4) <> '0000' THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")


def iso_sql(column: str) -> str:
    """DuckDB expression matching :func:`relata.functions.dates.iso_date`."""
    return _ISO_SQL.format(c=column)


def list_sql(items: list[tuple[str, str]]) -> str:
    """DuckDB: the names whose condition holds, in the given order, as a list."""
    parts = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in items)
    return f"list_filter([{parts}], lambda x: x IS NOT NULL)"


def utf16_sql(expr: str) -> str:
    """DuckDB: UTF-16 code units of a text (supplementary characters count 2)."""
    return (f"(length({expr}) + length(regexp_replace({expr}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))")


def width_sql(limits: list[tuple[str, int, str]]) -> str:
    """DuckDB: the over-wide columns of a row, as :func:`audits.too_wide` does."""
    items = []
    for name, width, unit in limits:
        if unit == "bytes":
            size = f"octet_length({name})"
        elif unit == "utf16":
            size = utf16_sql(f"rtrim({name}, ' ')")
        else:
            size = f"length(rtrim({name}, ' '))"
        items.append((name, f"{size} > {width}"))
    return list_sql(items)
