"""Declared rules on hand-built accepted and refused rows (made-up devices)."""

from pyspark.sql import functions as F

from relata.operators import audits
from relata.plans import equipment
from relata.plans.library import book_check_breaks


def test_width_limits(spark):
    df = spark.createDataFrame([("x" * 17, b"\x00" * 2000), ("x" * 18, b"\x00" * 2001),
                                ("x" * 17 + "   ", None)], "isbn string, image_binary binary")
    flags = [r[0] for r in df.select(audits.too_wide([("isbn", 17, "chars"),
                                                      ("image_binary", 2000, "bytes")])).collect()]
    assert flags == [[], ["isbn", "image_binary"], []]


def test_key_and_reference_audits(spark):
    makers = spark.createDataFrame([("Acme",), ("Bolt",)], "name string")
    devices = spark.createDataFrame([(1, "Acme", "Zed"), (2, "Zed", "Acme"), (3, None, "Acme")],
                                    "serial_number long, name string, maker string")
    orphans = audits.orphans(devices, makers, ["name"], ["name"]).collect()
    assert [r["serial_number"] for r in orphans] == [2]
    loans = spark.createDataFrame([(1, 1), (1, 2), (1, 1)], "book_id long, reader_id long")
    assert [tuple(r) for r in audits.key_copies(loans, ["book_id", "reader_id"]).collect()] == [(1, 1, 2)]


def test_composite_reference_skips_null_parts(spark):
    devices = spark.createDataFrame([(1, "a"), (2, "b")], "serial_number long, name string")
    links = spark.createDataFrame([(9, 1, "a"), (9, 1, "b"), (9, 2, None), (9, 3, "a")],
                                  "lab_id long, serial_number long, name string")
    got = sorted(tuple(r) for r in audits.orphans(links, devices, ["serial_number", "name"],
                                                  ["serial_number", "name"]).collect())
    assert got == [(9, 1, "b"), (9, 3, "a")]


def test_check_range_three_valued(spark):
    books = spark.createDataFrame([(1, "1951-01-01", 1), (2, "1950-12-31", 1), (3, "1999-01-01", 0),
                                   (4, None, 5), (5, "1999-01-01", None), (6, "bad", 0)],
                                  "id long, publish_date string, inflows int")
    assert sorted(r["id"] for r in book_check_breaks(books).collect()) == [2, 3, 6]


def test_inventory_pattern_and_padding(spark):
    devices = spark.createDataFrame([("0042",), ("0142",), (" 0042",), ("O042",), ("0",), (None,),
                                     ("00" + "9" * 20,)], "inventory_number string")
    bad = [r[0] for r in equipment.inventory_breaks(devices).collect()]
    assert bad == ["0142", " 0042", "O042", "0"]
    padded = devices.select(F.when(F.length("inventory_number") < 18,
                                   F.rpad("inventory_number", 18, " ")).otherwise(F.col("inventory_number")))
    lengths = [None if r[0] is None else len(r[0]) for r in padded.collect()]
    assert lengths == [18, 18, 18, 18, 18, None, 22]
