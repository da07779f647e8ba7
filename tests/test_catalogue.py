"""Subject words, on made-up texts with common, rare and look-alike words."""

import math
import random
import re
from collections import Counter

from relata.plans import catalogue


def shuffled_rows(node):
    """Rows written by the shuffles of an executed plan; a reused one counts once."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(node.plan())
    if kind == "ReusedExchangeExec":
        return 0
    own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    below = node.children()
    return own + sum(shuffled_rows(below.apply(i)) for i in range(below.size()))


def test_keywords_match_plain_weights_and_shuffle_few_words(spark):
    rng = random.Random(5)
    often = [f"w{chr(97 + i)}" for i in range(26)]
    books = [(i, rf"\b1 Every {' '.join(rng.choices(often, k=15))} only{'x' * (i % 150)}") for i in range(400)]
    books += [(1, "every \u0441at cat CAT"), (2, None), (500, None), (501, ""), (502, "every"), *books[:30]]
    texts, words = set((i, t) for i, t in books if t is not None), {}
    for i, text in texts:
        plain = re.sub(r"\\[A-Za-z]+(?:-?[0-9]+)?", " ", text)
        words.setdefault(i, Counter()).update(w.lower() for w in re.findall(r"[^\W\d_]+", plain))
    holders = Counter(w for found in words.values() for w in found)
    expected = set()
    for i, found in words.items():
        weights = sorted((-round(n * math.log(len(words) / holders[w]), 6), w, n) for w, n in found.items())
        expected |= {(i, w, n, -weight) for weight, w, n in weights[:10] if weight < 0}
    found = catalogue.keywords(spark.createDataFrame(books, "id long, rtf_text string"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to send around
    try:
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {(r["id"], r["word"], r["occurrences"], r["weight"]) for r in rows} == expected
    assert shuffled_rows(found._jdf.queryExecution().executedPlan()) < 3 * sum(map(len, words.values()))
