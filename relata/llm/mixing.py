"""Mix sources to target weights by capped water-filling.

Every source may be repeated a bounded number of times.  What a small source
cannot supply is shared among the others by weight, until no source is over
its limit.  Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.operators.numbering import dense_numbers
from relata.session import shared_dir

_SLOTS = 4096


def water_fill(sources: DataFrame, total: float, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to a table of ``(source, size, weight)``.

    Targets add up to ``total`` where the limits allow it.  In each round the
    sources at their limit of ``max_epochs`` times their size are set aside
    and the rest of ``total`` is shared by weight; only two sums per round
    reach the driver.  Empty sources have target 0.
    """
    limit = F.col("size") * float(max_epochs)
    level = None
    while True:
        full = F.lit(False) if level is None else F.col("weight") * level >= limit
        sums = sources.agg(F.sum(F.when(full, limit)).alias("used"),
                           F.sum(F.when(~full, F.col("weight"))).alias("weight"),
                           F.count(F.when(full, 1)).alias("n_full")).first()
        if not sums["weight"]:
            return sources.withColumn("target", limit)
        new = (total - (sums["used"] or 0.0)) / sums["weight"]
        if level is not None and sums["n_full"] == n_full:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level))
        level, n_full = new, sums["n_full"]


def _below(rows: DataFrame, slot: Column, amount: str, wanted: str) -> DataFrame:
    """Split each source's ``wanted`` amount over its slots, first slots first.

    Adds ``slot`` and ``slot_wanted``: what the row's slot is to supply.
    """
    slotted = rows.withColumn("slot", slot)
    sums = slotted.groupBy("source", wanted, "slot").agg(F.sum(amount).alias("slot_size"))
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    shares = sums.select(F.col("source").alias("_source"), F.col("slot").alias("_slot"), "slot_size", F.greatest(
        F.lit(0.0), F.least(F.col("slot_size"), F.col(wanted) - F.coalesce(F.sum("slot_size").over(before), F.lit(0))))
        .alias("slot_wanted"))
    return slotted.join(shares, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slot") == F.col("_slot"))) \
        .drop("_source", "_slot", wanted)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 42) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    A row's size is its number of words.  Sources in code point order, NULL
    last, take ``weights`` in turn; all targets together equal the size of
    the corpus.  Returns the id, ``size``, ``source_size``, ``target`` (of
    the source), ``copies`` (whole repetitions) and ``taken`` (words taken).

    Every document of a source is taken as many whole times as its target
    allows.  One further repetition goes to documents in a seeded order until
    the target is reached; the last of them counts with the words still
    missing, so each source meets its target to the word.  Rows without
    words are never taken.  Reruns take the same rows; of repeated rows it is
    open which one is the last.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col), F.col(source_col).alias("source"),
        F.size(F.array_remove(F.split(text, r"[ \t-\r]+"), "")).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.hash(text_col)).alias("draw")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    ranked = dense_numbers(sources, [F.col("source").asc_nulls_last()], "place") \
        .select("source", F.col("size").cast("double").alias("size"), weight.cast("double").alias("weight")).checkpoint()
    total = ranked.agg(F.sum("size")).first()[0] or 0.0
    filled = water_fill(ranked, total, max_epochs).select(
        F.col("source").alias("_source"), F.col("size").cast("long").alias("source_size"), "target")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    planned = (sized.join(filled, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
               .withColumn("epochs", epochs.cast("long"))
               .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("double")))
    # Two levels of slots leave a 16-millionth of a source to the last running sum.
    coarse = _below(planned, F.pmod("draw", F.lit(_SLOTS)), "size", "rest")
    inner = coarse.where("slot_wanted > 0 and slot_wanted < slot_size").drop("slot_size")
    whole = coarse.where("slot_wanted <= 0 or slot_wanted >= slot_size") \
        .withColumn("extra", F.when(F.col("slot_wanted") > 0, F.col("size")).otherwise(0))
    fine = _below(inner.withColumnRenamed("slot_wanted", "rest"),
                  F.pmod(F.shiftright("draw", 12), F.lit(_SLOTS)), "size", "rest")
    before = Window.partitionBy("source", "slot").orderBy("draw", id_col, "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    partly = fine.withColumn("extra", F.greatest(F.lit(0.0), F.least(
        F.col("size"), F.col("slot_wanted") - F.coalesce(F.sum("size").over(before), F.lit(0)))))
    columns = [id_col, "size", "source_size", "target", "epochs", F.col("extra").cast("long").alias("extra")]
    return whole.select(*columns).union(partly.select(*columns)).select(
        id_col, "size", "source_size", "target",
        (F.col("epochs") + F.when((F.col("size") > 0) & (2 * F.col("extra") >= F.col("size")), 1).otherwise(0))
        .alias("copies"),
        (F.col("epochs") * F.col("size") + F.col("extra")).alias("taken"))
