"""Catalogue jobs on a small hand-built firm (made-up makers and models)."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from relata.plans import firm


@pytest.fixture(scope="module")
def tables(spark):
    products = spark.createDataFrame(
        [("A", "101", "PC"), ("A", "201", "Laptop"), ("A", "301", "Printer"), ("B", "102", "PC"),
         ("B", "302", "Printer"), ("C", "103", "PC"), ("C", "901", None), ("D", "99", "Laptop"),
         ("E", "104", "pc "), ("E", "303", "Printer"), (None, "105", "PC")],
        "maker string, model string, type string")
    pcs = spark.createDataFrame(
        [(1, "101", 450, 64, Decimal("700.25")), (2, "101", 800, 128, Decimal("900")),
         (3, "102", 500, 32, Decimal("701")), (4, "103", 600, 32, Decimal("400")),
         (5, "104", 750, 32, Decimal("701.75")), (6, "105", 900, 64, None)],
        "code long, model string, speed int, ram int, price decimal(19,4)")
    laptops = spark.createDataFrame(
        [(1, "99", 64, 10.0, Decimal("700.50")), (2, "201", 64, 10.0, Decimal("1000")),
         (3, "201", 64, 10.0, Decimal("1099.50")), (4, "201", 128, None, None),
         (5, " 99", 128, None, Decimal("1200"))],
        "code long, model string, ram int, hd double, price decimal(19,4)")
    printers = spark.createDataFrame([(1, "301", Decimal("200")), (2, "302", Decimal("300"))],
                                     "code long, model string, price decimal(19,4)")
    return products, pcs, laptops, printers


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_matching_pairs(tables):
    _, _, laptops, _ = tables
    assert rows(firm.matching_pairs(laptops)) == [(201, 99, 10.0, 64), (201, 201, 10.0, 64)]


def test_matching_pairs_fails_on_a_partnered_non_integer_model(spark):
    bad = spark.createDataFrame([(1, "x1", 8, 1.0), (2, "7", 8, 1.0), (3, "y", 4, 2.0)],
                                "code long, model string, ram int, hd double")
    with pytest.raises(Exception):
        firm.matching_pairs(bad).collect()
    with pytest.raises(Exception):
        firm.matching_pairs(bad).count()
    alone = bad.where(F.col("code") == 3)
    assert firm.matching_pairs(alone).count() == 0


def test_makers_with_without(tables):
    products = tables[0]
    assert rows(firm.makers_with_without(products)) == [("B",), ("E",)]


def test_makers_of_minimum(tables):
    products, pcs, _, printers = tables
    assert rows(firm.makers_of_minimum(products, pcs, printers)) == [("B",)]


@pytest.mark.parametrize("narrow,expected", [
    ("round", [("101", Decimal("900.0000")), ("104", Decimal("701.7500"))]),
    (None, [("101", Decimal("900.0000")), ("102", Decimal("701.0000")), ("104", Decimal("701.7500"))]),
    ("truncate", [("101", Decimal("700.2500")), ("101", Decimal("900.0000")), ("102", Decimal("701.0000")),
                  ("104", Decimal("701.7500"))]),
])
def test_above_minimum(tables, narrow, expected):
    _, pcs, laptops, _ = tables
    assert rows(firm.above_minimum(pcs, laptops, narrow)) == expected


def test_above_minimum_of_empty_table_is_empty(tables):
    _, pcs, laptops, _ = tables
    assert firm.above_minimum(pcs, laptops.where("false")).count() == 0


def test_min_measure_at_least(tables):
    products, pcs, _, _ = tables
    got = rows(firm.min_measure_at_least(products, pcs).fillna("~", ["maker"]))
    assert got == [("B", 500), ("C", 600), ("E", 750), ("~", 900)]


def test_labelled_averages(tables):
    _, pcs, laptops, printers = tables
    got = {r["type"]: r["avg_price"] for r in
           firm.labelled_averages({"PC": pcs, "Laptop": laptops.where("false"), "Printer": printers}).collect()}
    assert got["PC"] == pytest.approx(680.6) and got["Laptop"] is None and got["Printer"] == 250.0


def test_product_mix(tables):
    got = {r["maker"]: tuple(r)[1:] for r in firm.product_mix(tables[0]).collect()}
    assert got["C"] == (1, 0, 0, 1) and got["E"] == (1, 0, 1, 0) and got[None] == (1, 0, 0, 0)


def test_price_model_matches_least_squares(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    x = rng.uniform(1, 10, size=(200, 4))
    y = 5 + x @ np.array([1.5, -2.0, 0.25, 3.0]) + rng.normal(0, 0.1, 200)
    rows_ = [(float(a), float(b), float(c), float(d), float(p)) for (a, b, c, d), p in zip(x, y)]
    rows_.append((None, 1.0, 1.0, 1.0, 9.0))  # incomplete rows are left out of the fit
    df = spark.createDataFrame(rows_, "speed double, ram double, hd double, screen double, price double")
    got = {r["term"]: r["coefficient"] for r in firm.price_model(df).collect()}
    design = np.column_stack([np.ones(200), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    for name, w in zip(["intercept", "speed", "ram", "hd", "screen"], want):
        assert got[name] == pytest.approx(w, rel=1e-6, abs=1e-6)


def test_unbeaten_offers_match_all_comparisons(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice("ab"), rng.randrange(9), rng.randrange(7), float(rng.randrange(-3, 6)), rng.randrange(40))
            for i in range(500)]
    rows += [(500 + i, *row[1:]) for i, row in enumerate(rows[:100])]
    odd = [(900, "a", None, 9, 9.0, 0), (901, "a", 9, 9, float("nan"), 0), (902, "c", 0, 0, 0.0, 0)]

    def beats(a, b):
        return a[1] == b[1] and a[2:] != b[2:] and a[2] >= b[2] and a[3] >= b[3] and a[4] >= b[4] and a[5] <= b[5]
    expected = {b[0] for b in rows if not any(beats(a, b) for a in rows)} | {902}
    schema = "code int, kind string, speed int, ram int, hd double, price int"
    assert {r["code"] for r in firm.unbeaten(spark.createDataFrame(rows + odd, schema)).collect()} == expected
    assert firm.unbeaten(spark.createDataFrame([], schema)).count() == 0
