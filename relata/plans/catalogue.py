"""The library's catalogue: subject words of the stored texts, and one entry per edition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.session import job_dir
from relata.sources.tables import read_table, write_table

_CONTROL_WORD = r"\\[A-Za-z]+(?:-?[0-9]+)?"


def keywords(books: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most characteristic words of each book's rich text.

    A word weighs its occurrences times the logarithm of how rare it is among
    the books; words of every book weigh nothing and are left out.  An id's
    different texts count together.

    Words that one book in a hundred holds are most of any text, yet few: at
    most a hundred times the words of an average book, however many books there
    are.  So their spread is sent to every task, and only rare words are joined
    by shuffling them.
    """
    texts = books.select("id", "rtf_text").where("rtf_text is not null").distinct()
    words = F.regexp_extract_all(F.regexp_replace("rtf_text", _CONTROL_WORD, " "), F.lit(r"\p{L}+"), F.lit(0))
    counts = texts.select("id", F.explode(words).alias("word")).groupBy("id", F.lower("word").alias("word")) \
        .agg(F.count("*").alias("occurrences"))
    # Counted from the occurrences, so that the words are not shuffled once with and once without them.
    spread = counts.groupBy("word").agg(F.count_if(F.col("occurrences") > 0).alias("holders"))
    total = texts.select(F.count_distinct("id").alias("total"))
    spread = spread.join(F.broadcast(total)).withColumn("common", F.col("holders") * 100 >= F.col("total"))  # one row
    common = F.broadcast(spread.where("common"))
    rare = counts.join(common, "word", "left_anti").join(spread.where("not common"), "word")
    weight = F.round(F.col("occurrences") * F.log(F.col("total") / F.col("holders")), 6)
    first = Window.partitionBy("id").orderBy(F.desc("weight"), "word")
    return (counts.join(common, "word").unionByName(rare)
            .select("id", "word", "occurrences", weight.alias("weight")).where("weight > 0")
            .withColumn("place", F.row_number().over(first)).where(F.col("place") <= top).drop("place"))


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most characteristic words of every book's stored text."""
    return keywords(read_table(spark, data_dir, "books"))


BOOK_KEYWORDS_SQL = r"""
WITH t AS (SELECT DISTINCT id, rtf_text FROM books WHERE rtf_text IS NOT NULL),
w AS (SELECT id, lower(unnest(regexp_extract_all(
        regexp_replace(rtf_text, '\\[A-Za-z]+(?:-?[0-9]+)?', ' ', 'g'), '\p{L}+'))) AS word FROM t),
c AS (SELECT id, word, count(*) AS occurrences FROM w GROUP BY id, word),
d AS (SELECT word, count(*) AS holders FROM c GROUP BY word),
s AS (SELECT id, word, occurrences,
             round(occurrences * ln((SELECT count(DISTINCT id) FROM t) / holders), 6) AS weight FROM c JOIN d USING (word)),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY weight DESC, word) AS place FROM s WHERE weight > 0)
SELECT id, word, occurrences, weight FROM r WHERE place <= 10
"""


def _weighted_sum(digits: Column, weights: list[int]) -> Column:
    """The sum of a text's digits times their weights; X is worth 10, other signs give NULL."""
    total = F.lit(0)
    for place, weight in enumerate(weights, 1):
        sign = F.substring(digits, place, 1)
        total = total + F.when(F.upper(sign) == "X", 10).otherwise(sign.try_cast("int")) * weight
    return total


def isbn13(text: str | Column) -> Column:
    """The 13 digits of an ISBN however it was typed, or NULL if it is not a valid one.

    Spaces, hyphens and a leading ``ISBN`` are ignored; the ten-sign form is
    converted.
    """
    plain = F.regexp_replace(F.translate(text, " -", ""), r"\A(?i:ISBN)", "")
    long = F.when(plain.rlike(r"\A[0-9]{13}\z") & (_weighted_sum(plain, [1, 3] * 6 + [1]) % 10 == 0), plain)
    body = F.concat(F.lit("978"), F.substring(plain, 1, 9))
    check = (10 - _weighted_sum(body, [1, 3] * 6) % 10) % 10
    short = F.when(plain.rlike(r"\A[0-9]{9}[0-9Xx]\z") & (_weighted_sum(plain, list(range(10, 0, -1))) % 11 == 0),
                   F.concat(body, check.cast("string")))
    return F.coalesce(long, short)


def editions(books: DataFrame) -> DataFrame:
    """One row per valid ISBN: the ids it is catalogued under and its number of spellings."""
    return books.select("id", "isbn", isbn13("isbn").alias("isbn13")).where("isbn13 is not null").distinct() \
        .groupBy("isbn13").agg(F.sort_array(F.collect_set("id")).alias("book_ids"), F.count_distinct("isbn").alias("spellings"))


def edition_register(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register every edition once, and set books without a usable ISBN aside in ``<out_dir>/books_without_isbn``."""
    books = read_table(spark, data_dir, "books")
    out_dir = out_dir or job_dir(spark, "edition_register")
    write_table(books.where(isbn13("isbn").isNull()), f"{out_dir}/books_without_isbn")
    return editions(books)


_SUM13 = " + ".join(f"CAST(p[{i}] AS INTEGER) * {3 - 2 * (i % 2)}" for i in range(1, 14))
_SUM10 = " + ".join(f"CAST(replace(upper(p[{i}]), 'X', '10') AS INTEGER) * {11 - i}" for i in range(1, 11))
_BODY = " + ".join(["38", *[f"CAST(p[{i}] AS INTEGER) * {1 + 2 * (i % 2)}" for i in range(1, 10)]])
EDITION_REGISTER_SQL = f"""
WITH b AS (SELECT DISTINCT id, isbn, regexp_replace(replace(replace(isbn, ' ', ''), '-', ''), '^[Ii][Ss][Bb][Nn]', '') AS p
           FROM books),
e AS (SELECT id, isbn, CASE
        WHEN regexp_full_match(p, '[0-9]{{13}}') THEN CASE WHEN ({_SUM13}) % 10 = 0 THEN p END
        WHEN regexp_full_match(p, '[0-9]{{9}}[0-9Xx]') THEN CASE WHEN ({_SUM10}) % 11 = 0
             THEN '978' || p[1:9] || CAST((10 - ({_BODY}) % 10) % 10 AS VARCHAR) END END AS isbn13 FROM b)
SELECT isbn13, list_sort(list(DISTINCT id)) AS book_ids, count(DISTINCT isbn) AS spellings
FROM e WHERE isbn13 IS NOT NULL GROUP BY isbn13
"""
