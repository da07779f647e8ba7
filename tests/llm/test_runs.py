"""Periodic runs against a plain search of every period."""

import random

import pytest
from pyspark.sql import functions as F

from relata.llm import runs


def plain_runs(words, shortest=12):
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(shortest, 2 * q) and not any(
                    words[start:start + length - p] == words[start + p:start + length] for p in range(1, q)):
                found.append((start, length, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("alphabet", [1, 2, 3, 8, 40])
def test_runs_match_a_plain_search(alphabet):
    rng, seen = random.Random(alphabet), 0
    for _ in range(400):
        words = [b"%d" % rng.randrange(alphabet) for _ in range(rng.randrange(70))]
        if words and rng.random() < 0.6:
            start = rng.randrange(len(words))
            period = rng.randrange(1, 2 + (len(words) - start) // 2)
            words = words[:start] + [words[start + i % period] for i in range(len(words) - start)]
        expected = plain_runs(words)
        seen += len(expected)
        assert runs.find_runs(words) == expected
    assert seen


def test_long_periods_and_fractions_are_found():
    rng = random.Random(1)
    base = [b"%d" % rng.randrange(3000) for _ in range(7000)]
    text = [b"a", b"b", *base, *base, *base[:500], b"c"]
    assert runs.find_runs(text) == [(2, 14500, 7000)]


def test_repeats_are_dropped_from_texts(spark):
    rows = [(0, None), (1, ""), (2, " \n "), (3, "a b " * 6), (4, "x " + "a b c\n" * 5 + "a d"), (5, "one two\x1cthree é"),
            (6, "a " * 11), (7, "a " * 12), (8, "a b c\n" * 5 + "b " * 20)]
    df = spark.createDataFrame(rows * 2, "id int, text string")
    found = {r["id"]: (sorted(map(tuple, r["f"]["runs"])), r["f"]["collapsed"])
             for r in df.select("id", runs.runs(F.col("text")).alias("f")).collect()}
    assert found == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([(0, 12, 2)], "a b"), 4: ([(1, 16, 3)], "x a b c d"),
                     5: ([], "one two\x1cthree é"), 6: ([], " ".join("a" * 11)), 7: ([(0, 12, 1)], "a"),
                     8: ([(0, 15, 3), (15, 20, 1)], "a b c b")}
