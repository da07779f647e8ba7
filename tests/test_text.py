"""Token functions on hand-built edge cases."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from relata.functions.text import (concat_as_empty, starts_with, suffix_after, text_equal,
                                   token_at, tokens, utf16_units)

S = " "
# (text, delimiter, index, split rows, token_at, suffix_after)
CASES = [
    ("a b c", S, 1, ["a", "b", "c"], "b", "b c"),
    ("a b c", S, 0, ["a", "b", "c"], "a", "a b c"),
    ("a  b", S, 1, ["a", "", "b"], "", " b"),
    (" a", S, 1, ["", "a"], "a", "a"),
    ("a b     ", S, 1, ["a", "b"], "b", "b  "),
    ("solo", S, 1, ["solo"], None, ""),
    ("solo ", S, 1, ["solo"], None, ""),
    ("solo   ", S, 1, ["solo"], None, ""),
    ("a b     ", S, 2, ["a", "b"], None, ""),
    ("", S, 1, [], None, ""),
    ("", ",", 0, [""], "", ""),
    ("a,b,", ",", 2, ["a", "b", ""], "", ""),
    ("a.b", ".", 1, ["a", "b"], "b", "b"),
    ("a b", S, -1, ["a", "b"], None, ""),
    ("a b", S, None, ["a", "b"], "a", "a b"),
    (None, S, 1, [], None, None),
]


@pytest.mark.parametrize("text,delim,index,rows,part,suffix", CASES)
def test_token_functions(spark, text, delim, index, rows, part, suffix):
    df = spark.createDataFrame([(text,)], "s string")
    exploded = [r[0] for r in df.select(F.explode(tokens("s", delim))).collect()]
    assert exploded == rows
    got = df.select(token_at("s", delim, index).alias("p"), suffix_after("s", delim, index).alias("x")).first()
    assert got["p"] == part
    assert got["x"] == suffix


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab ;", max_size=12), min_size=1, max_size=8))
def test_non_space_tokens_rejoin(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rejoined = df.select("s", F.array_join(tokens("s", ";"), ";").alias("j")).collect()
    assert all(r["s"] == r["j"] for r in rejoined)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab ", max_size=12), min_size=1, max_size=8))
def test_space_tokens_rejoin_to_trimmed_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", F.array_join(tokens("s", " "), " ").alias("j")).collect()
    assert all(r["s"].rstrip(" ") == r["j"] for r in rows)


def test_text_rules(spark):
    df = spark.createDataFrame([("Vega", "VEGA  ", "a\U0001F600", None)], "a string, b string, c string, d string")
    r = df.select(text_equal("a", "b").alias("eq"), text_equal("a", "d").alias("eq_null"),
                  utf16_units("c").alias("u"), starts_with(F.lit("cobb"), "C").alias("c1"),
                  starts_with(F.lit("Сobb"), "C").alias("c2"),
                  concat_as_empty(F.col("a"), F.lit(" "), F.col("d"), F.lit(" "), F.col("a")).alias("cat")).first()
    assert r["eq"] is True and r["eq_null"] is None
    assert r["u"] == 3
    assert r["c1"] is True and r["c2"] is False
    assert r["cat"] == "Vega  Vega"


def test_prefixes_of_any_length(spark):
    df = spark.createDataFrame([("Cole",), ("cobb",), ("Clay",), ("C",), ("Соль",), (None,)], "s string")
    assert [r["s"] for r in df.where(starts_with("s", "Co")).collect()] == ["Cole", "cobb"]
