"""Toxicity scores on made-up texts."""

import random

from pyspark.sql import functions as F

from relata.llm import toxicity

FILLER = "table window river garden morning paper bridge yellow summer winter street corner music letter".split()


def scores(spark, texts, model):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return [r["s"] for r in df.select("id", toxicity.score(F.col("text"), model).alias("s")).orderBy("id").collect()]


def learned(spark, rows, **settings):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    return toxicity.train(df.select("doc_id", "text", F.lit("x").alias("label"), F.lit(1).alias("pick")),
                          df.select("doc_id", "toxic", F.lit("y").alias("text")), **settings)


def test_pairs_of_terms_count_beyond_their_own_weights(spark):
    # Each word alone says nothing: only certain pairs are marked.
    rng = random.Random(2)

    def text(pair):
        words = rng.sample(FILLER, 8) + list(pair)
        rng.shuffle(words)
        return " ".join(words)
    pairs = {("ugh", "northerners"): 1, ("meh", "southerners"): 1, ("ugh", "southerners"): 0, ("meh", "northerners"): 0}
    rows = [(text(pair), mark) for pair, mark in pairs.items() for _ in range(80)]
    model = learned(spark, rows)
    held_out = [(text(pair), mark) for pair, mark in pairs.items() for _ in range(25)]
    found = scores(spark, [t for t, _ in held_out], model)
    assert sum((s >= 0.5) == bool(mark) for s, (_, mark) in zip(found, held_out)) >= 95


def test_odd_texts_have_scores_and_copies_take_one_place(spark):
    rng = random.Random(3)
    rows = [(" ".join(rng.sample(FILLER, 6) + ["nitwit"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(150)]
    rows += [(None, 0), ("", 0), ("no mark", None), ("odd mark", 7)]
    once, often = learned(spark, rows), learned(spark, rows + rows[:1] * 500)
    assert once.slots == often.slots and once.bias == often.bias
    found = scores(spark, [None, "", "...", "nitwit", "The NITWITS! " * 3000, "river " * 5000], once)
    assert all(0 <= s <= 1 for s in found)
    assert min(found[3:5]) >= 0.7 and max(*found[:3], found[5]) < 0.7


def test_one_or_no_label_gives_a_constant(spark):
    assert scores(spark, ["a", None], learned(spark, [("a b", 0)])) < [1e-9, 1e-9]
    assert min(scores(spark, ["a", None], learned(spark, [("a b", 1)]))) > 0.999
