"""Numbering, components and sketches against brute-force answers."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from relata.operators.components import bipartite_components
from relata.operators.numbering import dense_numbers
from relata.operators.sketches import distinct_count_estimate


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 3))), max_size=60),
       st.integers(1, 7))
def test_dense_numbers_follow_the_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int")
    got = dense_numbers(df, [F.col("a").desc(), F.col("b").asc_nulls_first()], "n",
                        num_partitions=parts).collect()
    assert sorted(r["n"] for r in got) == list(range(1, len(rows) + 1))
    by_number = [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["n"])]
    assert by_number == sorted(by_number, key=lambda t: (-t[0], -1 if t[1] is None else t[1]))


def test_dense_numbers_split_a_hot_tied_group(spark):
    df = spark.range(5000).select(F.lit(1).alias("k"))
    got = dense_numbers(df, [F.col("k")], "n", num_partitions=8, start=11)
    assert got.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (11, 5010, 5000)


def _components_by_union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for b, r in edges:
        ra, rb = find(("b", b)), find(("r", r))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    label = {}
    for members in groups.values():
        smallest = min(n[1] for n in members if n[0] == "r")
        for n in members:
            label[n] = smallest
    return label


def test_bipartite_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randint(1, 40), rng.randint(1, 60)) for _ in range(70)]
    edges += [(100 + i, 200 + i) for i in range(10)] + [(100 + i + 1, 200 + i) for i in range(9)]
    df = spark.createDataFrame(edges, "book long, reader long")
    books, readers = bipartite_components(df, "book", "reader")
    want = _components_by_union_find(edges)
    got = {("b", r["id"]): r["component"] for r in books.collect()}
    got.update({("r", r["id"]): r["component"] for r in readers.collect()})
    assert got == want


def test_long_chain_converges_to_its_smallest_reader(spark):
    # A path book0-reader0-book1-reader1-... with the smallest reader at the far end.
    n = 60
    edges = [(i, 1000 - i) for i in range(n)] + [(i + 1, 1000 - i) for i in range(n - 1)]
    df = spark.createDataFrame(edges, "book long, reader long")
    books, readers = bipartite_components(df, "book", "reader")
    assert {r["component"] for r in books.collect()} == {1000 - (n - 1)}
    assert {r["component"] for r in readers.collect()} == {1000 - (n - 1)}


def test_distinct_estimate_exact_when_small_and_close_when_large(spark):
    small = [(1, i % 37) for i in range(500)] + [(2, 7)]
    large = [(3, i) for i in range(20000)]
    df = spark.createDataFrame(small + large, "k long, v long")
    got = {r["k"]: r["n"] for r in distinct_count_estimate(df, "k", "v", "n").collect()}
    assert got[1] == 37 and got[2] == 1
    assert abs(got[3] - 20000) <= 0.05 * 20000


def test_sizing_grows_with_input():
    from relata.session import sizing_conf

    small, large = sizing_conf(10 * 1024 ** 2), sizing_conf(100 * 1024 ** 4)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)


def test_identity_with_seed_and_step(spark):
    df = spark.createDataFrame([(c,) for c in "dcba"], "c string")
    got = dense_numbers(df, [F.col("c")], "id", start=100, step=10, num_partitions=3).orderBy("id").collect()
    assert [(r["c"], r["id"]) for r in got] == [("a", 100), ("b", 110), ("c", 120), ("d", 130)]
