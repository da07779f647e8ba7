"""Document fingerprints from spot signatures, and the similarity join on them.

A spot signature is a common word (the anchor) with the next few content
words after it.  Running text is full of anchors; menus, tables and headers
are not, so a fingerprint describes mostly what a page says and not how it is
framed.  Content words out of reach of any anchor are described by themselves.

Defined results: a NULL or blank text has an empty fingerprint; equal texts
have equal fingerprints; two empty fingerprints are alike (1.0) and an empty
one is unlike any other (0.0).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
ANCHORS = frozenset("""
a an and are as at be by for from had has have he in is it not of on or she that the they this to was were which with you
als am auf aus bei das dem den der des die durch ein eine er es für ich im ist mit nach nicht sich sie und von zu
au aux avec ce ces dans de du elle en est et il je la le les mais ne nous par pas pour que qui sur un une vous
con del el ella las lo los más no o para pero por se sin su sus una y
""".split())

_WORD = re.compile(r"\w+|\n")


def signatures(text: str | None, anchors: frozenset[str] = ANCHORS, chain: int = 2) -> np.ndarray:
    """The sorted distinct signature hashes (32 bit) of one text.

    Every line start counts as an anchor too.  Each content word that follows
    no anchor closely enough to be in its chain starts a chain of its own, so
    every word is described, in any language, and an edit changes only the
    signatures around it.  A chain cut short by the end of the text counts; a
    text without any content word is its own single signature.
    """
    if not text or text.isspace():
        return np.empty(0, np.uint32)
    content, starts, alone, reach = [], [("\n", 0)], [], chain
    for word in _WORD.findall(text.lower()):
        if word in anchors or word == "\n":
            starts.append((word, len(content)))
            reach = len(content) + chain
        else:
            if len(content) >= reach:
                alone.append(len(content))
            content.append(word)
    if content:
        found = {f"{word} {' '.join(content[at:at + chain])}" for word, at in starts if at < len(content)}
        found.update([" ".join(content[at:at + chain]) for at in alone])
    else:
        found = {text}
    return np.array(sorted({xxhash.xxh32_intdigest(s) for s in found}), np.uint32)


def fingerprint(text: Column, anchors: frozenset[str] = ANCHORS, chain: int = 2) -> Column:
    """The fingerprint of each text: its signature hashes, ascending, as ``binary``.

    Each hash takes four big-endian bytes, so ``hex(fingerprint)`` reads as
    eight digits per signature.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([signatures(t.as_py(), anchors, chain).astype(">u4").tobytes() for t in texts],
                           pa.binary())
    return F.arrow_udf(run, "binary")(text)


def overlap(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets, or 0.0 if below ``at_least``.

    Set sizes bound the likeness from above, so pairs of very different
    lengths are dismissed before their signatures are compared.
    """
    small, large = sorted((len(a), len(b)))
    if large == 0:
        return 1.0
    if small == 0 or small < at_least * large:
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    likeness = common / (small + large - common)
    return likeness if likeness >= at_least else 0.0


def likeness(left: Column, right: Column, at_least: float = 0.0) -> Column:
    """The pruned Jaccard likeness (0 to 1) of two fingerprint columns."""
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lefts, rights in batches:
            yield pa.array([overlap(np.frombuffer(a.as_py() or b"", ">u4"), np.frombuffer(b.as_py() or b"", ">u4"),
                                    at_least) for a, b in zip(lefts, rights)], pa.float64())
    return F.arrow_udf(run, "double")(left, right)


def similar_fingerprints(docs: DataFrame, id_col: str, fingerprint_col: str,
                         at_least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Join fingerprints whose likeness is ``at_least`` or more.

    Returns ``(pairs, members)``.  ``members`` gives every document the
    smallest id with an equal fingerprint (``class_id``); ``pairs`` links
    classes as ``(left_id, right_id, likeness)``, so copies are never
    expanded into pairs.  Empty fingerprints form a class without links.

    Fingerprints are partitioned by set length: partition boundaries grow by
    ``1 / at_least``, so partners lie in the same partition or the next one.
    Within a partition only the rarest signatures are indexed, as many as any
    partner above the threshold must share one of.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(fingerprint_col).alias("print"))
    classes = named.groupBy("print").agg(F.min("id").alias("class_id"))
    members = named.join(classes, named["print"].eqNullSafe(classes["print"]), "left").select("id", "class_id")

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, data in zip(batch["class_id"], batch["print"]):
                sigs = np.frombuffer(data.as_py() or b"", ">u4").astype("i8")
                yield pa.record_batch([pa.array([key.as_py()] * len(sigs), pa.int64()),
                                       pa.array(np.full(len(sigs), len(sigs), "i8")), pa.array(sigs)],
                                      ["class_id", "n", "sig"])

    sigs = classes.select(F.col("class_id").cast("long"), "print") \
        .mapInArrow(explode, "class_id long, n long, sig long")
    counts = sigs.groupBy("sig").agg(F.count("*").alias("df"))
    ranked = (sigs.join(counts, "sig").groupBy("class_id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "sig"))).alias("sigs")))
    part = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(1 / at_least)) + 1e-9)
    needed = F.col("n") - F.ceil(F.col("n") * at_least - 1e-9) + 1
    index = ranked.select("class_id", "n", part.alias("part"),
                          F.explode(F.slice("sigs.sig", F.lit(1), needed.cast("int"))).alias("sig"))
    left = index.select(F.col("class_id").alias("left_id"), F.col("n").alias("n_left"), "sig",
                        F.explode(F.array(F.col("part"), F.col("part") + 1)).alias("part"), F.col("part").alias("own"))
    right = index.select(F.col("class_id").alias("right_id"), F.col("n").alias("n_right"), "sig", "part")
    met = (left.join(right, ["part", "sig"])
           .where((F.col("own") < F.col("part")) | (F.col("left_id") < F.col("right_id")))
           .where(F.least("n_left", "n_right") >= at_least * F.greatest("n_left", "n_right") - 1e-9)
           .select("left_id", "right_id").distinct())
    prints = classes.select("class_id", "print")
    pairs = (met.join(prints.toDF("left_id", "left_print"), "left_id")
             .join(prints.toDF("right_id", "right_print"), "right_id")
             .select("left_id", "right_id", likeness(F.col("left_print"), F.col("right_print"), at_least)
                     .alias("likeness"))
             .where(F.col("likeness") > 0))
    return pairs, members
