"""Loans compared with loans, on made-up rows with very busy readers; and what clean loads leave behind."""

import datetime as dt
import random

import pytest

from relata.plans import library, loads


def day(n):
    return (dt.date(2020, 1, 1) + dt.timedelta(n)).isoformat()


def rows_made(node):
    """The most rows that any step of an executed plan gave out."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return rows_made(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return rows_made(node.plan())
    rows, below = node.metrics().get("numOutputRows"), node.children()
    return max([rows.get().value() if rows.isDefined() else 0] + [rows_made(below.apply(i)) for i in range(below.size())])


def test_no_stored_row_refers_to_a_missing_one(spark, sf001, scratch):
    first = loads.library_clean_load(spark, sf001, scratch).collect()
    stored = {t: spark.read.parquet(f"{scratch}/{t}") for t in ("genres", "books", "readers", "loans")}
    for child, parent, key in (("books", "genres", "genre_id"), ("loans", "books", "book_id"), ("loans", "readers", "reader_id")):
        ids = stored[parent].select(stored[parent]["id"].alias(key))
        assert stored[child].join(ids, key, "left_anti").isEmpty()
    assert dict(stored["books"].dtypes)["available"] == "boolean" and dict(stored["loans"].dtypes)["out_date"] == "date"
    counts = {r["table_name"]: r for r in first}
    for table, df in stored.items():
        aside = spark.read.parquet(f"{scratch}/{table}_quarantine")
        assert df.count() == counts[table]["accepted"]
        assert aside.count() == counts[table]["broken"] + counts[table]["orphaned"]
        assert aside.where("size(broken) = 0").isEmpty()
    assert sorted(loads.library_clean_load(spark, sf001, scratch).collect()) == sorted(first)


def test_a_bad_parent_takes_its_children_along(spark, scratch):
    tables = {
        "genres": spark.createDataFrame([(1, "Prose"), (2, None)], "id long, genre string"),
        "books": spark.createDataFrame(
            [(i, f"T{i}", genre, "2001-01-01", 1, f"i{i}", "hard", "P", "text", 1) for i, genre in ((1, 1), (2, 2), (3, 1))],
            "id long, title string, genre_id long, publish_date string, inflows int, isbn string, cover string, "
            "publisher string, rtf_text string, available int"),
        "readers": spark.createDataFrame([(1, "A B", "1", "x", "1990-01-01")],
                                         "id long, full_name string, phone_number string, adress string, birth_date string"),
        "loans": spark.createDataFrame([(1, 1, "2020-01-01", "2020-01-02"), (2, 1, "2020-01-01", "2020-01-02"),
                                        (1, 1, "2020-01-01", "2020-01-02")],
                                       "book_id long, reader_id long, out_date string, return_date string")}
    report = loads.load_clean(tables, (library.GENRES, library.BOOKS, library.READERS, library.LOANS), scratch)
    assert {tuple(r) for r in report.collect()} == {
        ("genres", 2, 0, 1, 0, 1), ("books", 3, 0, 0, 1, 2), ("readers", 1, 0, 0, 0, 1), ("loans", 3, 1, 0, 1, 1)}


def test_registry_tables_are_accepted_one_by_one(spark, scratch):
    from relata.plans.equipment import EMPLOYEES, LABS, MAKERS, PERIODS
    day0, day1 = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    tables = {
        "makers": spark.createDataFrame([("Acme", "Road 1", "12345")], "name string, adress string, phone_number string"),
        "labs": spark.createDataFrame([(1, "Optics")], "lab_id long, name string"),
        "employees": spark.createDataFrame([(1, "chief", "Ann", None, "Lee"), (1, "chief", "Ann", None, "Lee")],
                                           "employee_id long, position string, first_name string, middle_name string, last_name string"),
        "dates": spark.createDataFrame([(1, 1, 1, day1, day0)], "id long, lab_id long, employee_id long, return_date date, get_date date")}
    report = loads.load_checked(tables, (MAKERS, LABS, EMPLOYEES, PERIODS), scratch, together=False).collect()
    assert {r["table_name"]: r["loaded"] for r in report} == {"makers": True, "labs": True, "employees": False, "dates": False}
    assert {(r["table_name"], r["rule"]) for r in report if r["violations"]} == {("employees", "primary_key")}
    assert spark.read.parquet(f"{scratch}/makers").first()["phone_number"] == "12345".ljust(20)
