"""SimHash near-duplicate groups found by meet-in-the-middle ball hashing.

Two fingerprints within ``max_distance`` bits share a point halfway between
them.  Every distinct fingerprint therefore emits all variants within half
that distance, and a shuffle on the variants brings partners together; no
fingerprint is compared with another it does not meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.llm.graph import component_roots
from relata.llm.worker import release_state
from relata.session import shared_dir

_BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of one text, as a signed integer.

    Letters A-Z are lower-cased and words are runs of non-space characters
    (ASCII spaces).  Each shingle of ``shingle`` words counts as often as it
    occurs; shorter texts are one shingle, and texts without words give 0.
    A bit is set if it is set in over half of the shingle hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=seed), shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """The SimHash of each text as ``bigint``; see :func:`simhash`."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_state()
        for texts in batches:
            yield pa.array([simhash(t.as_py(), shingle, seed) for t in texts], pa.int64())
    return F.arrow_udf(run, "bigint")(text)


def links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_distance`` bits.

    ``prints`` holds distinct fingerprints in column ``fp``.  Every true pair
    ends up connected, directly or through the smallest fingerprint near
    their halfway point, and every returned link is verified.  A variant is
    met by at most as many fingerprints as a ball has points, so no group
    grows with the data.
    """
    reach = -(-max_distance // 2)
    masks = [(sum(1 << b for b in bits), r) for r in range(reach + 1) for bits in combinations(range(64), r)]
    ball = F.array(*[F.struct(F.lit(m - (1 << 64) if m >> 63 else m).cast("long").alias("mask"),
                              F.lit(r).alias("flips")) for m, r in masks])
    met = Window.partitionBy("variant")
    # The anchor lies within max_distance - reach of the variant, every other
    # member within reach, so anchor and member differ in max_distance bits at most.
    anchor = F.min(F.when(F.col("flips") <= max_distance - reach, F.col("fp"))).over(met)
    return (prints.select("fp", F.explode(ball).alias("move"))
            .select("fp", F.col("fp").bitwiseXOR(F.col("move.mask")).alias("variant"), F.col("move.flips").alias("flips"))
            .select(F.col("fp").alias("a"), anchor.alias("b"))
            .where(F.col("a") != F.col("b")).distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_distance: int = 2, seed: int = 42) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable through links of
    ``max_distance`` differing bits or fewer, the row's own included; NULL
    ids never name a component unless all its ids are NULL.  Rows without
    words share the fingerprint 0 and are linked like any other.  Other
    columns of ``docs`` are ignored, repeated rows are kept.
    """
    shared_dir(docs.sparkSession)
    marked = docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle, seed).alias("fp")).checkpoint()
    prints = marked.groupBy("fp").agg(F.min(id_col).alias("first_id")).checkpoint()
    roots = component_roots(links(prints.select("fp"), max_distance))
    rooted = prints.join(roots, prints["fp"] == roots["node"], "left") \
        .select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(id_col, F.col("fp").alias("fingerprint"), "component_id")
