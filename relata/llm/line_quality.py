"""Quality rules for documents, with cross-document line frequency.

Lines that many documents of one host share are menus, notices and other
boilerplate.  They are found by hashing normalised lines and counting the
distinct documents that hold each; a document that consists mostly of such
lines is rejected.  Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
_SPACE_RUN = r"[ \t-\r]+"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more.

    Only texts with a repeated window are sorted.  Equal windows then stand
    side by side, and the words they cover are counted once each.
    """
    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda at, k: F.when(
            k + 1 < F.size(places), F.least(F.lit(3), F.get(places, k + 1) - at)).otherwise(3))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def among(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, k: (F.get(ordered, k - 1)["h"].eqNullSafe(x["h"]))
                         | (F.get(ordered, k + 1)["h"].eqNullSafe(x["h"])))
        return _let(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0) \
            .otherwise(_let(F.sort_array(placed), among))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(_let(windows, count))


def text_measures(text: Column) -> dict[str, Column]:
    """Counts of each whole text; NULL counts as empty.

    ``n_words`` and ``n_repeat_words`` come as the struct column ``words``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _SPACE_RUN), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return {
        "words": _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                repeated_words(w).cast("long").alias("n_repeat_words"))),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long"),
    }


def _line_key(line: Column, host_col: str) -> Column:
    """A line of a host, whatever its spaces and letter case."""
    return F.xxhash64(F.col(host_col), F.lower(F.translate(line, SPACES, "")))


def _common_lines(docs: DataFrame, text_col: str, host_col: str, max_share: float, max_documents: int) -> DataFrame:
    """``(copy, line, chars)``: the boilerplate lines of each distinct text, ``copy`` being the hash of host and text.

    Copies of a text on one host are one document, so they do not make each
    other's lines common.  A line is boilerplate if over ``max_share`` of the
    distinct documents of its host hold it, so the size of the table does not
    matter.  Up to ``max_documents`` documents are too few to tell.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    line = F.transform(F.split(text, "\n"), lambda x: F.struct(
        _line_key(x, host_col).alias("line"), F.length(F.translate(x, SPACES, "")).alias("chars")))
    keys = [F.xxhash64(host_col).alias("host"), F.xxhash64(host_col, text_col).alias("copy")]
    distinct = docs.select(*keys, line.alias("lines")).groupBy("host", "copy").agg(F.first("lines").alias("lines"))
    lines = distinct.select("host", "copy", F.explode("lines").alias("own")) \
        .select("host", "copy", "own.line", "own.chars").where("chars > 0")
    per_document = lines.groupBy("host", "copy", "line").agg(F.sum("chars").alias("chars"))
    hosts = docs.select(*keys).distinct().groupBy("host").agg(F.count("*").alias("documents"))
    common = per_document.groupBy("host", "line").count().where(F.col("count") > max_documents) \
        .join(hosts, "host").where(F.col("count") > max_share * F.col("documents")).select("line")
    return per_document.join(common, "line").select("copy", "line", "chars")


def boilerplate(docs: DataFrame, text_col: str, host_col: str, max_share: float, max_documents: int) -> DataFrame:
    """``(copy, common_chars)``: the letters each distinct text has in boilerplate lines (see :func:`_common_lines`)."""
    return _common_lines(docs, text_col, host_col, max_share, max_documents) \
        .groupBy("copy").agg(F.sum("chars").alias("common_chars"))


def remove_boilerplate(docs: DataFrame, text_col: str = "text", host_col: str = "source", max_share: float = 0.05,
                       max_documents: int = 5) -> DataFrame:
    """``docs`` with the boilerplate lines taken out of every text; all rows, other columns and other lines stay.

    NULL and empty texts stay as they are.  Rows without a host form a host
    of their own.
    """
    common = _common_lines(docs, text_col, host_col, max_share, max_documents) \
        .groupBy("copy").agg(F.collect_set("line").alias("common"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(host_col, text_col).alias("copy"),
                       F.col(text_col).alias("text"), F.col(host_col).alias("host")).join(common, "copy", "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("common", _line_key(x, "host"))), "\n")
    return rows.select(F.col("doc").withField(text_col, F.when(F.col("common").isNull(), F.col("text")).otherwise(left))
                       .alias("doc")).select("doc.*")


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
            max_share: float = 0.05, max_documents: int = 5, min_left: float = 0.3) -> DataFrame:
    """Measures and verdict for every row of ``docs``.

    ``base_failed`` holds for texts of under 50 words or with over half of
    their words in repeated 3-word windows.  ``common_chars`` counts the
    letters in lines removed as boilerplate (see :func:`boilerplate`);
    ``kept`` is false if the base rules fail or less than ``min_left`` of the
    text remains after the removal.  NULL and empty texts fail; rows without
    a host form a host of their own; repeated rows get equal verdicts.
    """
    measured = docs.select(F.col(id_col), F.xxhash64(host_col, text_col).alias("copy"),
                           *[c.alias(name) for name, c in text_measures(F.col(text_col)).items()]) \
        .select(id_col, "copy", "words.n_words", "word_chars", "n_symbols", "n_dup_lines", "words.n_repeat_words")
    common = boilerplate(docs, text_col, host_col, max_share, max_documents)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("word_chars") - F.col("common_chars")
    return (measured.join(common, "copy", "left").fillna(0, ["common_chars"])
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= min_left * F.col("word_chars")))
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "common_chars"))
