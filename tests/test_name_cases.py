"""Name searches, namesakes, year gaps and labels on hand-built rows.

The passengers, ships and towns below are made up for the tests.
"""

import datetime as dt

import pytest

from relata.functions.text import starts_with, suffix_after, token_at
from relata.plans import equipment, names, trips
from relata.plans.library import year_gaps

PASSENGERS = ["Zoe Carter", "Mia Ann Cole", "Carl Diaz", "Bo Cruz Vega", "Al cobb"]


@pytest.fixture(scope="module")
def passengers(spark):
    return spark.createDataFrame([(i, n) for i, n in enumerate(PASSENGERS)], "id long, full_name string")


def test_alternate_search_flips_parity_after_an_odd_name(passengers):
    got = [r["splitdata"] for r in names.alternate_words(passengers).collect()]
    assert sorted(got) == sorted(["Carter", "Carl", "cobb"])


def test_second_word_search(passengers):
    part = passengers.select(token_at("full_name", " ", 1).alias("p"))
    got = [r["p"] for r in part.where(starts_with("p", "C")).collect()]
    assert sorted(got) == sorted(["Carter", "Cruz", "cobb"])


def test_suffix_search(passengers):
    part = passengers.select(suffix_after("full_name", " ", 1).alias("p"))
    got = [r["p"] for r in part.where(starts_with("p", "C")).collect()]
    assert sorted(got) == sorted(["Carter", "Cruz Vega", "cobb"])


def test_namesakes_collate_and_sort(spark):
    ships = spark.createDataFrame([("Vega", "Vega"), ("Lyra", "Vega"), ("Altair", "ALTAIR "), (None, None)],
                                  "name string, trade_mark string")
    assert [r["name"] for r in equipment.namesakes(ships).collect()] == ["Altair", "Vega"]


def test_year_gap_is_not_an_age(spark):
    loans = spark.createDataFrame([(1, 7, "2020-01-01")], "book_id long, reader_id long, out_date string")
    readers = spark.createDataFrame([(7, "2019-12-31"), (7, "2019-12-31")], "id long, birth_date string")
    got = year_gaps(loans, readers).collect()
    assert [r["year_gap"] for r in got] == [1, 1]
    assert got[0]["out_date"] == dt.date(2020, 1, 1)


def test_route_labels_keep_spaces_of_a_missing_town(spark):
    trip = spark.createDataFrame([("Oslo", None)], "town_from string, town_to string")
    r = trips.route_labels(trip).first()
    assert (r["trip_road"], r["comment"]) == ("Oslo ", "from Oslo to ")


def test_surnames_ignore_case_and_count_readers_once(spark):
    readers = spark.createDataFrame([(1, "Mia Cole"), (1, "Mia Cole"), (2, "Al cole  "), (3, "Solo"),
                                     (4, "  "), (5, None), (6, "Ann Smith-Jones")], "id long, full_name string")
    got = {r["surname"]: r["readers"] for r in names.surname_readers(readers).collect()}
    assert got == {"cole": 2, "solo": 1, "smith-jones": 1}
