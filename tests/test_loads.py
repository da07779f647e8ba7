"""Loading disciplines: quarantine, all-or-nothing load, appends, merges."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from relata.plans import ledgers, loads
from relata.sources.tables import read_back, write_table

# Made-up library rows for the tests; names, ISBNs and phones are invented.
GENRES = [(1, "Poetry"), (2, "Drama")]
BOOKS = [(1, "Kobzar", 1, "1951-01-01", 1, "978-966-03-4661-5", "hard", "Dnipro", "{\\rtf1}", 1),
         (2, "Sad", 2, "2020-05-05", 3, "ISBN-2", "soft", "Osnovy", "{\\rtf1}", 0)]
READERS = [(1, "Ann Cole", "+380", "Kyiv", "0900-03-15"), (2, "Bo Cruz", "+381", "Lviv", "2070-01-01")]
LOANS = [(1, 1, "2021-01-01", "2021-01-02"), (2, 2, "1459-01-01", "1603-01-01")]

BOOK_SCHEMA = ("id long, title string, genre_id long, publish_date string, inflows int, isbn string, "
               "cover string, publisher string, rtf_text string, available int")
READER_SCHEMA = "id long, full_name string, phone_number string, adress string, birth_date string"
LOAN_SCHEMA = "book_id long, reader_id long, out_date string, return_date string"


def batch(spark, books=BOOKS, loans=LOANS):
    return (spark.createDataFrame(GENRES, "id long, genre string"),
            spark.createDataFrame(books, BOOK_SCHEMA),
            spark.createDataFrame(READERS, READER_SCHEMA),
            spark.createDataFrame(loans, LOAN_SCHEMA))


def test_clean_batch_loads_every_table(spark, scratch):
    report = loads.validated_load(*batch(spark), scratch).collect()
    assert len(report) == 18 and all(r["violations"] == 0 and r["loaded"] for r in report)
    for table, n in [("genres", 2), ("books", 2), ("readers", 2), ("loans", 2)]:
        assert read_back(spark, f"{scratch}/{table}").count() == n
    books = read_back(spark, f"{scratch}/books").orderBy("id").collect()
    assert books[0]["publish_date"] == dt.date(1951, 1, 1) and books[1]["available"] is False
    readers = read_back(spark, f"{scratch}/readers").orderBy("id").collect()
    assert readers[0]["birth_date"] == dt.date(900, 3, 15)


def test_one_bad_row_refuses_the_whole_batch(spark, scratch):
    bad_books = BOOKS + [(3, "Old", 1, "1950-12-31", 1, "ISBN-3", "x", "y", "z", 1)]
    report = {(r["table_name"], r["rule"]): (r["violations"], r["loaded"])
              for r in loads.validated_load(*batch(spark, books=bad_books), scratch).collect()}
    assert report[("books", "check")] == (1, False)
    assert report[("loans", "primary_key")] == (0, False)
    assert sorted(os.listdir(scratch)) == ["load_report"]


def test_report_counts_each_rule(spark, scratch):
    loans = LOANS + [(1, 1, "2021/01/05", None), (9, 1, "2021-01-01", "2021-01-01")]
    report = {(r["table_name"], r["rule"]): r["violations"]
              for r in loads.validated_load(*batch(spark, loans=loans), scratch).collect()}
    assert report[("loans", "conversion")] == 1
    assert report[("loans", "not_null")] == 1
    assert report[("loans", "primary_key")] == 2
    assert report[("loans", "foreign_key")] == 1


def test_quarantine_split_keeps_every_row_once(spark, scratch):
    loans = LOANS + [(1, 1, "2021-02-01", "2021-02-01"), (7, 2, "x", None)]
    g, b, r, lo = batch(spark, loans=loans)
    classified = loads.classify_loans(lo, b, r)
    loads.split_loans(classified, f"{scratch}/ok", f"{scratch}/bad")
    ok, bad = read_back(spark, f"{scratch}/ok"), read_back(spark, f"{scratch}/bad")
    assert ok.count() + bad.count() == 4
    reasons = sorted(tuple(x["reasons"]) for x in bad.collect())
    assert reasons == [("bad_out_date", "bad_return_date", "unknown_book"),
                       ("date_order", "duplicate_key"), ("duplicate_key",)]


def test_append_continues_identities(spark, scratch):
    table = f"{scratch}/genres"
    write_table(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, genre string"), table)
    new = spark.createDataFrame([("e",), ("d",)], "genre string")
    got = loads.append_with_identity(new, table, "id", [F.col("genre")]).orderBy("id").collect()
    assert [(x["id"], x["genre"]) for x in got] == [(4, "d"), (5, "e")]
    assert read_back(spark, table).count() == 5


def test_daily_merge_in_batches_equals_one_shot(spark, scratch):
    def t(day, hour):
        return dt.datetime(2020, 1, day, hour)

    rows = [(1, dt.date(2020, 1, 1), Decimal(5), t(1, 1)), (1, dt.date(2020, 1, 1), Decimal(7), t(1, 3)),
            (1, dt.date(2020, 1, 1), None, t(1, 3)), (2, dt.date(2020, 2, 1), Decimal(1), t(2, 1)),
            (2, dt.date(2020, 2, 1), Decimal(1), t(2, 1)), (3, dt.date(2020, 3, 9), None, t(3, 1))]
    df = spark.createDataFrame(rows, "point int, date date, out decimal(19,4), recorded_at timestamp")
    one = f"{scratch}/one"
    ledgers.merge_daily_reports(df, one)
    many = f"{scratch}/many"
    for lo, hi in [(3, 6), (0, 3), (0, 3)]:
        ledgers.merge_daily_reports(spark.createDataFrame(rows[lo:hi], df.schema), many)
    a = sorted(tuple(r) for r in ledgers.read_daily_ledger(spark, one).collect())
    b = sorted(tuple(r) for r in ledgers.read_daily_ledger(spark, many).collect())
    assert a == b and len(a) == 3
    assert a[0][2] == Decimal(7)


def test_refused_load_reruns_to_the_same_report(spark, sf001, scratch):
    first = sorted(tuple(r) for r in loads.library_validated_load(spark, sf001, scratch).collect())
    second = sorted(tuple(r) for r in loads.library_validated_load(spark, sf001, scratch).collect())
    assert first == second and len(first) == 18
    assert not any(r[3] for r in first)
    assert sorted(os.listdir(scratch)) == ["load_report"]


def test_clean_equipment_loads_and_pads(spark, scratch):
    # Made-up devices and placements for the test.
    devices = spark.createDataFrame(
        [(1, "Scope", "Acme", "0042", b"\x01", "a.png", "x;y", "Scope", "optic")],
        "serial_number long, name string, maker string, inventory_number string, image_binary binary, "
        "image_name string, parameters string, trade_mark string, type string")
    placements = spark.createDataFrame([(7, 1, "Scope")], "lab_id long, serial_number long, name string")
    report = loads.validated_equipment_load(devices, placements, scratch).collect()
    assert len(report) == 7 and all(r["loaded"] and r["violations"] == 0 for r in report)
    stored = read_back(spark, f"{scratch}/devices").first()
    assert stored["inventory_number"] == "0042" + " " * 14
    bad = placements.union(spark.createDataFrame([(7, 1, "scope")], placements.schema))
    again = loads.validated_equipment_load(devices, bad, f"{scratch}/second").collect()
    assert not any(r["loaded"] for r in again)
    assert sorted(os.listdir(f"{scratch}/second")) == ["load_report"]


def test_append_continues_with_a_step_and_seeds_an_empty_table(spark, scratch):
    table = f"{scratch}/makers"
    write_table(spark.createDataFrame([(10, "a")], "id long, name string"), table)
    new = spark.createDataFrame([("c",), ("b",)], "name string")
    got = loads.append_with_identity(new, table, "id", [F.col("name")], step=5).orderBy("id").collect()
    assert [(x["id"], x["name"]) for x in got] == [(15, "b"), (20, "c")]
    empty = f"{scratch}/empty"
    write_table(spark.createDataFrame([], "id long, name string"), empty)
    got = loads.append_with_identity(new, empty, "id", [F.col("name")], seed=1).orderBy("id").collect()
    assert [x["id"] for x in got] == [1, 2]


def test_stopped_merge_changes_nothing_and_can_be_repeated(spark, scratch):
    # Made-up reports: the second merge corrects one day and adds another month.
    schema = "point int, date date, out decimal(19,4), recorded_at timestamp"
    day, later = dt.date(2020, 1, 5), dt.date(2020, 3, 1)
    first = [(1, day, Decimal(10), dt.datetime(2020, 1, 6)), (2, day, None, dt.datetime(2020, 1, 6))]
    second = [(1, day, Decimal(12), dt.datetime(2020, 2, 1)), (1, later, Decimal(5), dt.datetime(2020, 3, 2))]

    def stored():
        return sorted((r["point"], r["date"], r["out"]) for r in ledgers.read_daily_ledger(spark, scratch).collect())

    ledgers.merge_daily_reports(spark.createDataFrame(first, schema), scratch)
    before = stored()
    # A merge that stopped after logging its batch has not touched the table.
    spark.createDataFrame(second[:1], schema).write.parquet(f"{scratch}/log/batch=stopped/month=2020-01")
    assert stored() == before == [(1, day, Decimal(10)), (2, day, None)]
    for _ in range(2):
        ledgers.merge_daily_reports(spark.createDataFrame(second, schema), scratch)
        assert stored() == [(1, day, Decimal(12)), (1, later, Decimal(5)), (2, day, None)]
