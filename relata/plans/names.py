"""Words of reader names: the legacy database's split, part and cut functions as jobs.

The legacy database has three table functions that loop over one string.  Here each
is a native expression over a whole column (``split`` + ``posexplode``,
``get``, ``substring``), so a table of names is split in one scan with no
Python per row.  The three surname searches are the legacy reports' three attempts
at "surnames starting with C"; the prefix is matched on Latin C only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import starts_with, suffix_after, token_at, tokens
from relata.operators.numbering import dense_numbers
from relata.sources.tables import read_table


def _readers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readers")


def split_words(readers: DataFrame, col: str = "full_name") -> DataFrame:
    """One row per space-separated word: id, 0-based position, token."""
    return readers.select("id", F.posexplode(tokens(col, " ")).alias("position", "token"))


def split_reader_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every reader's full name into words, keeping empty words."""
    return split_words(_readers(spark, data_dir)).select(
        "id", F.col("position").cast("int"), "token")


SPLIT_READER_NAMES_SQL = """
SELECT id, CAST(pos - 1 AS INTEGER) AS position, parts[pos] AS token
FROM (SELECT id, string_split(rtrim(full_name, ' '), ' ') AS parts FROM readers
      WHERE rtrim(full_name, ' ') <> '') s,
     range(1, len(parts) + 1) r(pos)
"""


def reader_name_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second word of every reader's full name (NULL if there is none)."""
    return _readers(spark, data_dir).select("id", token_at("full_name", " ", 1).alias("string_part"))


READER_NAME_TOKEN_SQL = """
SELECT id, CASE WHEN rtrim(full_name, ' ') = '' THEN NULL
                ELSE string_split(rtrim(full_name, ' '), ' ')[2] END AS string_part
FROM readers
"""


def reader_name_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything after the first word of every reader's full name."""
    return _readers(spark, data_dir).select("id", suffix_after("full_name", " ", 1).alias("string_part"))


READER_NAME_SUFFIX_SQL = """
WITH s AS (SELECT id, full_name, length(rtrim(full_name, ' ')) AS l FROM readers),
p AS (SELECT id, full_name, l, instr(substr(full_name, 1, l), ' ') AS sp FROM s)
SELECT id, CASE WHEN full_name IS NULL THEN NULL
                WHEN sp = 0 THEN ''
                ELSE substr(full_name, sp + 1, l) END AS string_part
FROM p
"""


def second_word_search(spark: SparkSession, data_dir: str, prefix: str = "C") -> DataFrame:
    """Second words of reader names that start with C."""
    part = reader_name_token(spark, data_dir)
    return part.where(starts_with("string_part", prefix)).select("string_part")


SECOND_WORD_SEARCH_SQL = f"""
WITH t AS ({READER_NAME_TOKEN_SQL})
SELECT string_part FROM t WHERE substr(string_part, 1, 1) IN ('C', 'c')
"""


def surname_suffix_search(spark: SparkSession, data_dir: str, prefix: str = "C") -> DataFrame:
    """Everything after the first word, where it starts with C."""
    part = reader_name_suffix(spark, data_dir)
    return part.where(starts_with("string_part", prefix)).select("string_part")


SURNAME_SUFFIX_SEARCH_SQL = f"""
WITH t AS ({READER_NAME_SUFFIX_SQL})
SELECT string_part FROM t WHERE substr(string_part, 1, 1) IN ('C', 'c')
"""


def alternate_words(readers: DataFrame, prefix: str = "C") -> DataFrame:
    """The first legacy search: even-numbered words across the table.

    Words are numbered 1..n by full name descending, then id, then position,
    with the distributed numbering (no single-partition window); words with
    an even number that start with the prefix are kept.  A name with an odd
    word count flips the parity of the names after it, as in the legacy report.
    """
    words = readers.select("id", "full_name",
                           F.posexplode(tokens("full_name", " ")).alias("position", "splitdata"))
    order = [F.col("full_name").desc(), F.col("id").asc(), F.col("position").asc()]
    numbered = dense_numbers(words, order, "n")
    return numbered.where((F.col("n") % 2 == 0) & starts_with("splitdata", prefix)) \
        .select("splitdata")


def alternate_surname_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even-numbered name words starting with C, numbered across the table."""
    return alternate_words(_readers(spark, data_dir))


ALTERNATE_SURNAME_SEARCH_SQL = """
WITH w AS (
  SELECT id, full_name, pos - 1 AS position, parts[pos] AS splitdata
  FROM (SELECT id, full_name, string_split(rtrim(full_name, ' '), ' ') AS parts FROM readers
        WHERE rtrim(full_name, ' ') <> '') s, range(1, len(parts) + 1) r(pos)),
n AS (SELECT splitdata, row_number() OVER (ORDER BY full_name DESC, id, position) AS rn FROM w)
SELECT splitdata FROM n WHERE rn % 2 = 0 AND substr(splitdata, 1, 1) IN ('C', 'c')
"""


def _with_surname(readers: DataFrame) -> DataFrame:
    """Reader ids with the lower-cased last word of their full name, where there is one."""
    last = F.try_element_at(tokens("full_name", " "), F.lit(-1))
    return readers.select("id", F.lower(last).alias("surname")).where(
        F.col("surname").isNotNull() & (F.col("surname") != ""))


def surname_readers(readers: DataFrame) -> DataFrame:
    """Distinct reader ids per lower-cased last word of the full name."""
    return _with_surname(readers).groupBy("surname").agg(F.count_distinct("id").alias("readers"))


def surname_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many readers share each surname, ignoring case."""
    return surname_readers(_readers(spark, data_dir))


SURNAME_COUNTS_SQL = """
WITH s AS (SELECT id, lower(string_split(rtrim(full_name, ' '), ' ')[-1]) AS surname FROM readers
           WHERE rtrim(full_name, ' ') <> '')
SELECT surname, count(DISTINCT id) AS readers FROM s WHERE surname <> '' GROUP BY surname
"""


def surname_directory(readers: DataFrame) -> DataFrame:
    """What a search box shows for every beginning of a surname.

    Readers are counted per surname first, and only counts are spread over the
    prefixes.  An id with several surnames would count twice where they begin
    alike; those few ids are taken off again.
    """
    named = _with_surname(readers).distinct()
    prefixes = F.transform(F.sequence(F.lit(1), F.length("surname")), lambda n: F.substring("surname", F.lit(1), n))
    surnames = named.groupBy("surname").agg(F.count("id").alias("readers"))
    first = F.min(F.struct((-F.col("readers")).alias("order"), "surname"))
    counted = surnames.select(F.explode(prefixes).alias("prefix"), "surname", "readers").groupBy("prefix").agg(
        F.sum("readers").alias("readers"), F.count("*").alias("surnames"), first["surname"].alias("likeliest"))
    several = named.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    twice = (named.join(several, "id").select("id", F.explode(prefixes).alias("prefix")).groupBy("id", "prefix")
             .agg((F.count("*") - 1).alias("extra")).groupBy("prefix").agg(F.sum("extra").alias("extra")))
    return counted.join(twice, "prefix", "left").select(
        "prefix", (F.col("readers") - F.coalesce("extra", F.lit(0))).alias("readers"), "surnames", "likeliest")


def surname_type_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every beginning of a surname its readers, surnames and likeliest surname."""
    return surname_directory(_readers(spark, data_dir))


SURNAME_TYPE_AHEAD_SQL = """
WITH s AS (SELECT DISTINCT id, lower(string_split(rtrim(full_name, ' '), ' ')[-1]) AS surname FROM readers
           WHERE rtrim(full_name, ' ') <> ''),
c AS (SELECT surname, count(*) AS n FROM s WHERE surname <> '' GROUP BY surname),
p AS (SELECT id, s.surname, n, substr(s.surname, 1, k) AS prefix
      FROM s JOIN c USING (surname), range(1, length(s.surname) + 1) r(k)),
b AS (SELECT prefix, surname, row_number() OVER (PARTITION BY prefix ORDER BY n DESC, surname) AS place FROM p)
SELECT prefix, count(DISTINCT id) AS readers, count(DISTINCT surname) AS surnames,
       (SELECT surname FROM b WHERE b.prefix = p.prefix AND place = 1) AS likeliest
FROM p GROUP BY prefix
"""


def one_slip_apart(surnames: DataFrame) -> DataFrame:
    """Each surname with every other one that is a single inserted, deleted or replaced character away.

    Surnames without their n-th character meet those of the same form (one
    character replaced) and whole surnames (one character too many).  As many
    meet at one form as there are characters at most.
    """
    names = surnames.select("surname", "readers")
    cut = F.transform(F.sequence(F.lit(1), F.length("surname")), lambda n: F.struct(n.alias("place"), F.concat(
        F.substring("surname", F.lit(1), n - 1), F.substring("surname", n + 1, F.length("surname"))).alias("rest")))
    forms = names.select("surname", "readers", F.explode(cut).alias("cut")).select("surname", "readers", "cut.*")
    other = names.toDF("suggestion", "others")
    replaced = forms.join(forms.toDF("suggestion", "others", "place", "rest"), ["place", "rest"]).where("surname != suggestion")
    longer = forms.select("surname", "readers", "rest").distinct().join(other, F.col("rest") == F.col("suggestion"))
    return replaced.select("surname", "suggestion", F.col("others").alias("readers")).union(
        longer.select(F.explode(F.array(F.struct("surname", "suggestion", F.col("others").alias("readers")), F.struct(
            F.col("suggestion").alias("surname"), F.col("surname").alias("suggestion"), "readers"))).alias("p")).select("p.*"))


def surname_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every surname the others that one typing slip turns it into."""
    return one_slip_apart(surname_readers(_readers(spark, data_dir)))


SURNAME_SUGGESTIONS_SQL = """
WITH s AS (SELECT id, lower(string_split(rtrim(full_name, ' '), ' ')[-1]) AS surname FROM readers
           WHERE rtrim(full_name, ' ') <> ''),
c AS (SELECT surname, length(surname) AS n, count(DISTINCT id) AS readers FROM s WHERE surname <> '' GROUP BY surname),
p AS (SELECT a.surname AS a, b.surname AS b, a.n AS na, b.n AS nb, a.readers AS ra, b.readers AS rb
      FROM c a JOIN c b ON a.surname <> b.surname AND a.n - b.n IN (0, 1)),
k AS (SELECT *, len(list_filter(range(1, na + 1), lambda i: substr(a, 1, i - 1) = substr(b, 1, i - 1)
          AND substr(a, i + 1) = substr(b, i + nb - na + 1))) AS ways FROM p)
SELECT a AS surname, b AS suggestion, rb AS readers FROM k WHERE ways > 0
UNION ALL SELECT b, a, ra FROM k WHERE ways > 0 AND na > nb
"""
