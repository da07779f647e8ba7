"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight of its own, each term has a short vector; the product of two
terms' vectors is the weight of meeting both.  An insult next to the mention
of a group can so weigh more, or less, than the two apart, which added
weights cannot express.

Terms are words and their beginnings, so other forms of a known word count.
Defined results: every text has a score from 0 to 1, also NULL (read as
empty) and texts without a known term.  Without any labelled text all scores
are 0.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.session import shared_dir

_SLOTS = 1 << 22
_BEGINNINGS = (4, 5, 6, 7)
_REMEMBERED = 1 << 17
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class FactorModel:
    """``slots`` maps a hashed term to its row in ``weights`` and ``factors``."""

    slots: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _slots(word: str) -> tuple[int, ...]:
    """The hashed terms of a word: itself, and its first 4 to 7 letters if it is longer."""
    parts = (word, *(f"{word[:n]}-" for n in _BEGINNINGS if n < len(word)))
    return tuple(zlib.crc32(part.encode()) % _SLOTS for part in parts)


def _counter(known: dict[int, int] | None = None) -> Callable[[str | None], Counter[int]]:
    """A function that counts the terms of a text: by slot, or only ``known`` ones by their place.

    It remembers the words met lately, so frequent ones are hashed once.
    """
    @lru_cache(maxsize=_REMEMBERED)
    def places(word: str) -> tuple[int, ...]:
        return _slots(word) if known is None else tuple(known[s] for s in _slots(word) if s in known)

    def count(text: str | None) -> Counter[int]:
        found: Counter[int] = Counter()
        for word, times in Counter(_WORD.findall((text or "").lower())).items():
            for place in places(word):
                found[place] += times
        return found
    return count


def _scores(rows: np.ndarray, places: np.ndarray, values: np.ndarray, n: int, model: FactorModel) -> np.ndarray:
    """The score of ``n`` texts, given as (row, term, value) triples."""
    total = model.bias + np.bincount(rows, values * model.weights[places], n)
    for factor in model.factors.T:
        parts = values * factor[places]
        total += (np.bincount(rows, parts, n) ** 2 - np.bincount(rows, parts ** 2, n)) / 2
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(terms_of: np.ndarray, labels: np.ndarray, factors: int = 8, steps: int = 200, rate: float = 0.05,
        decay: float = 1e-3) -> tuple[float, np.ndarray, np.ndarray]:
    """``(bias, weights, factors)`` for a matrix of term values and 0/1 labels.

    Gradient descent with adaptive steps on the logistic loss, both labels
    weighing the same.  The start is seeded, so reruns agree.
    """
    x, squares, truth = terms_of, terms_of ** 2, labels.astype(np.float64)
    share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    values = [np.zeros(1), np.zeros(x.shape[1]), np.random.default_rng(7).normal(0, 0.05, (x.shape[1], factors))]
    mean, spread = ([np.zeros_like(v) for v in values] for _ in "ab")
    for step in range(1, steps + 1):
        bias, weights, vectors = values
        sums = x @ vectors
        total = bias + x @ weights + ((sums ** 2).sum(1) - squares @ (vectors ** 2).sum(1)) / 2
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - truth) * share
        slopes = [error.sum(keepdims=True), x.T @ error + decay * weights,
                  x.T @ (error[:, None] * sums) - vectors * (squares.T @ error)[:, None] + decay * vectors]
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            spread[i] = 0.99 * spread[i] + 0.01 * slope ** 2
            values[i] = values[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(spread[i] / (1 - 0.99 ** step)) + 1e-8)
    return float(values[0][0]), values[1], values[2]


def _sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_label: int) -> DataFrame:
    """``(label, pick, text)``: about ``per_label`` distinct texts of each label, chosen by their hash.

    Hashes alone meet the labels.  The chosen ones, whose number is bounded,
    are then broadcast to fetch their texts, so no text is shuffled unchosen.
    """
    named = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")) \
        .withColumn("pick", F.xxhash64("text"))
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    distinct = named.select("id", "pick").join(marked, "id").groupBy("label", "pick").agg(F.min("id").alias("id")).checkpoint()
    limits = {r["label"]: int(min(1.0, per_label / r["count"]) * (1 << 31)) for r in distinct.groupBy("label").count().collect()}
    limit = F.when(F.col("label") == 1, limits.get(1, 0)).otherwise(limits.get(0, 0))
    chosen = distinct.where(F.pmod(F.col("pick"), F.lit(1 << 31)) < limit)
    return named.join(F.broadcast(chosen), ["id", "pick"]).groupBy("label", "pick").agg(F.min("text").alias("text"))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          texts_per_label: int = 2000, features: int = 512) -> FactorModel:
    """Learn from the documents that ``labels`` marks 1 or 0.

    About ``texts_per_label`` distinct whole texts of each label teach the
    model; copies of a text take one place.  Of their terms, the ``features``
    whose presence tells most about the label are used.  The driver receives
    only these terms of the sampled texts.
    """
    shared_dir(docs.sparkSession)
    kind = pa.list_(pa.struct([("slot", pa.int32()), ("times", pa.int32())]))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = _counter()
        for texts in batches:
            yield pa.array([[{"slot": s, "times": n} for s, n in terms(t.as_py()).items()] for t in texts], kind)

    sample = _sample(docs, labels, id_col, text_col, label_col, texts_per_label) \
        .select("label", "pick", F.arrow_udf(count, "array<struct<slot:int,times:int>>")("text").alias("terms")).checkpoint()
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return FactorModel({}, 30.0 if 1 in sizes else -30.0, np.zeros(0), np.zeros((0, 1)))
    held = F.sum("label") / sizes[1], F.sum(1 - F.col("label")) / sizes[0]
    share = F.count("*") / sum(sizes.values())
    told = F.abs(held[0] - held[1]) / F.sqrt(share * (1 - share) + 1e-6)
    slots = {r["slot"]: n for n, r in enumerate(
        sample.select("label", F.explode("terms.slot").alias("slot")).groupBy("slot").agg(told.alias("told"))
        .orderBy(F.desc("told"), "slot").limit(features).collect())}
    known = F.filter("terms", lambda t: t["slot"].isin(list(slots)))
    rows = sorted(sample.select("label", "pick", known["slot"], known["times"]).collect())
    values = np.zeros((len(rows), max(1, len(slots))))
    for row, (_, _, own, times) in enumerate(rows):
        values[row, [slots[s] for s in own]] = np.log1p(times)
    return FactorModel(slots, *fit(values, np.array([r["label"] for r in rows])))


def score(text: Column, model: FactorModel) -> Column:
    """How likely each whole text is toxic, from 0 to 1."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = _counter(model.slots)
        for texts in batches:
            known = [(row, place, times) for row, t in enumerate(texts) for place, times in terms(t.as_py()).items()]
            rows, places, times = np.array(known, np.int64).reshape(-1, 3).T
            yield pa.array(_scores(rows, places, np.log1p(times), len(texts), model))
    return F.arrow_udf(run, "double")(text)
