"""Library load batches: books, readers, loans and genres as they arrive.

The declared library schema requires every column, keys on ``id``, a unique
ISBN, width limits, a publication year after 1950 with a positive inflow
count, and loans that name existing books and readers.  The raw batches break
all of these, so each rule is an audit job; conform jobs give raw text its
declared types, and summary jobs profile the loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.functions.dates import iso_date
from relata.operators import audits
from relata.operators.numbering import dense_numbers
from relata.operators.sketches import distinct_count_estimate
from relata.operators.specs import Reference, TableSpec, conform
from relata.plans.sql import iso_sql, list_sql, width_sql
from relata.sources.tables import read_table

BOOK_COLUMNS = ["id", "title", "genre_id", "publish_date", "inflows", "isbn", "cover",
                "publisher", "rtf_text", "available"]
READER_COLUMNS = ["id", "full_name", "phone_number", "adress", "birth_date"]
LOAN_COLUMNS = ["book_id", "reader_id", "out_date", "return_date"]

# Declared widths: (column, limit, unit).  Unicode columns count UTF-16 units.
BOOK_WIDTHS = [("title", 255, "utf16"), ("isbn", 17, "chars"), ("cover", 50, "chars"),
               ("publisher", 255, "chars")]
READER_WIDTHS = [("full_name", 255, "utf16"), ("phone_number", 30, "chars"),
                 ("adress", 255, "chars")]
GENRE_WIDTHS = [("genre", 255, "utf16")]

# The declared library tables.
GENRES = TableSpec("genres", ("id", "genre"), ("id",), tuple(GENRE_WIDTHS))
BOOKS = TableSpec("books", tuple(BOOK_COLUMNS), ("id",), tuple(BOOK_WIDTHS),
                  dates=("publish_date",), flags=("available",), unique=("isbn",),
                  references=(Reference(("genre_id",), "genres", ("id",)),),
                  check=lambda: (F.year(iso_date("publish_date")) > 1950) & (F.col("inflows") > 0))
READERS = TableSpec("readers", tuple(READER_COLUMNS), ("id",), tuple(READER_WIDTHS), dates=("birth_date",))
LOANS = TableSpec("loans", tuple(LOAN_COLUMNS), ("book_id", "reader_id"),
                  dates=("out_date", "return_date"),
                  references=(Reference(("book_id",), "books", ("id",)), Reference(("reader_id",), "readers", ("id",))))


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- conform ----------------------------------------------------------------

def conform_book_rows(books: DataFrame) -> DataFrame:
    """ISO date text to a date, 0/1 to a boolean; everything else unchanged."""
    return conform(books, BOOKS)


def conform_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw book rows with their declared types."""
    return conform_book_rows(_t(spark, data_dir, "books"))


CONFORM_BOOKS_SQL = f"""
SELECT id, title, genre_id, {iso_sql('publish_date')} AS publish_date, inflows, isbn, cover,
       publisher, rtf_text, CASE WHEN available IS NULL THEN NULL ELSE available <> 0 END AS available
FROM books
"""


def conform_reader_rows(readers: DataFrame) -> DataFrame:
    """Birth date text to a date; names, phones and addresses untouched."""
    return conform(readers, READERS)


def conform_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reader rows with their declared types."""
    return conform_reader_rows(_t(spark, data_dir, "readers"))


CONFORM_READERS_SQL = f"""
SELECT id, full_name, phone_number, adress, {iso_sql('birth_date')} AS birth_date FROM readers
"""


def conform_loan_rows(loans: DataFrame) -> DataFrame:
    """Both loan date texts to dates."""
    return conform(loans, LOANS)


def conform_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loan rows with their declared types."""
    return conform_loan_rows(_t(spark, data_dir, "loans"))


CONFORM_LOANS_SQL = f"""
SELECT book_id, reader_id, {iso_sql('out_date')} AS out_date, {iso_sql('return_date')} AS return_date
FROM loans
"""


# --- keys -----------------------------------------------------------------------

def audit_reader_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader ids held by more than one row."""
    return audits.key_copies(_t(spark, data_dir, "readers"), ["id"])


AUDIT_READER_KEY_SQL = "SELECT id, count(*) AS copies FROM readers GROUP BY id HAVING count(*) >= 2"


def audit_book_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book ids held by more than one row, telling copies from reused ids."""
    return audits.key_copies_and_variants(_t(spark, data_dir, "books"), ["id"])


AUDIT_BOOK_KEY_SQL = """
WITH w AS (SELECT id, count(*) AS n FROM books GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS variants FROM w GROUP BY id HAVING sum(n) >= 2
""".replace("GROUP BY ALL_COLUMNS_PLACEHOLDER", "GROUP BY " + ", ".join(BOOK_COLUMNS))


def audit_loan_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book and reader pairs held by more than one loan row."""
    return audits.key_copies(_t(spark, data_dir, "loans"), ["book_id", "reader_id"])


AUDIT_LOAN_KEY_SQL = """
SELECT book_id, reader_id, count(*) AS copies FROM loans GROUP BY book_id, reader_id HAVING count(*) >= 2
"""


def audit_isbn_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISBN values held by more than one row; all NULLs form one group."""
    return audits.key_copies(_t(spark, data_dir, "books"), ["isbn"])


AUDIT_ISBN_UNIQUE_SQL = "SELECT isbn, count(*) AS copies FROM books GROUP BY isbn HAVING count(*) >= 2"


# --- references --------------------------------------------------------------------

def audit_book_genre_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book rows whose genre id names no genre."""
    books, genres = _t(spark, data_dir, "books"), _t(spark, data_dir, "genres")
    return audits.orphans(books, genres, ["genre_id"], ["id"]).select("id", "genre_id")


AUDIT_BOOK_GENRE_REFS_SQL = """
SELECT id, genre_id FROM books b
WHERE genre_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM genres g WHERE g.id = b.genre_id)
"""


def loan_reference_flags(loans: DataFrame, books: DataFrame, readers: DataFrame) -> DataFrame:
    """Loans with ``has_book`` and ``has_reader`` flags from distinct parent ids."""
    book_ids = books.select(F.col("id").alias("book_id")).distinct().withColumn("has_book", F.lit(True))
    reader_ids = readers.select(F.col("id").alias("reader_id")).distinct() \
        .withColumn("has_reader", F.lit(True))
    return (loans.join(book_ids, "book_id", "left").join(reader_ids, "reader_id", "left")
            .withColumn("has_book", F.coalesce("has_book", F.lit(False)))
            .withColumn("has_reader", F.coalesce("has_reader", F.lit(False))))


def audit_loan_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan rows naming a book or reader missing from the batch."""
    flagged = loan_reference_flags(*[_t(spark, data_dir, n) for n in ("loans", "books", "readers")])
    missing = (F.when(~F.col("has_book") & ~F.col("has_reader"), F.lit("both"))
               .when(~F.col("has_book"), F.lit("book")).otherwise(F.lit("reader")))
    return (flagged.where(~F.col("has_book") | ~F.col("has_reader"))
            .select("book_id", "reader_id", missing.alias("missing")))


AUDIT_LOAN_REFS_SQL = """
WITH f AS (
  SELECT book_id, reader_id,
         EXISTS (SELECT 1 FROM books b WHERE b.id = l.book_id) AS hb,
         EXISTS (SELECT 1 FROM readers r WHERE r.id = l.reader_id) AS hr
  FROM loans l)
SELECT book_id, reader_id,
       CASE WHEN NOT hb AND NOT hr THEN 'both' WHEN NOT hb THEN 'book' ELSE 'reader' END AS missing
FROM f WHERE NOT hb OR NOT hr
"""


# --- row rules ------------------------------------------------------------------------

def audit_reader_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader rows with NULL columns, naming them in table order."""
    readers = _t(spark, data_dir, "readers")
    flagged = readers.select("id", audits.null_columns(READER_COLUMNS).alias("null_columns"))
    return flagged.where(F.size("null_columns") > 0)


AUDIT_READER_REQUIRED_SQL = f"""
WITH f AS (SELECT id, {list_sql([(c, f'{c} IS NULL') for c in READER_COLUMNS])} AS null_columns FROM readers)
SELECT id, null_columns FROM f WHERE len(null_columns) > 0
"""


def audit_book_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book rows with text wider than its declared width."""
    books = _t(spark, data_dir, "books")
    flagged = books.select("id", audits.too_wide(BOOK_WIDTHS).alias("too_wide"))
    return flagged.where(F.size("too_wide") > 0)


AUDIT_BOOK_WIDTHS_SQL = f"""
WITH f AS (SELECT id, {width_sql(BOOK_WIDTHS)} AS too_wide FROM books)
SELECT id, too_wide FROM f WHERE len(too_wide) > 0
"""


def audit_reader_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader rows with text wider than its declared width."""
    readers = _t(spark, data_dir, "readers")
    flagged = readers.select("id", audits.too_wide(READER_WIDTHS).alias("too_wide"))
    return flagged.where(F.size("too_wide") > 0)


AUDIT_READER_WIDTHS_SQL = f"""
WITH f AS (SELECT id, {width_sql(READER_WIDTHS)} AS too_wide FROM readers)
SELECT id, too_wide FROM f WHERE len(too_wide) > 0
"""


def book_check_breaks(books: DataFrame) -> DataFrame:
    """Rows whose check (year after 1950 and positive inflows) is false.

    SQL's three-valued logic decides: an unknown check passes.
    """
    year = F.year(iso_date("publish_date"))
    return books.where(~((year > 1950) & (F.col("inflows") > 0)))


def audit_book_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book rows published in 1950 or earlier or with no positive inflows."""
    return book_check_breaks(_t(spark, data_dir, "books")).select("id", "publish_date", "inflows")


AUDIT_BOOK_RULES_SQL = f"""
SELECT id, publish_date, inflows FROM books
WHERE NOT (year({iso_sql('publish_date')}) > 1950 AND inflows > 0)
"""


def audit_loan_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans returned on or before the day they went out."""
    loans = conform_loan_rows(_t(spark, data_dir, "loans"))
    return loans.where(F.col("return_date") <= F.col("out_date"))


AUDIT_LOAN_DATE_ORDER_SQL = f"""
WITH c AS ({CONFORM_LOANS_SQL})
SELECT book_id, reader_id, out_date, return_date FROM c WHERE return_date <= out_date
"""


# --- summaries ----------------------------------------------------------------------------

def loan_history(loans: DataFrame) -> DataFrame:
    """Per book id: loan rows, distinct readers, first loan and last return."""
    return loans.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_distinct("reader_id").alias("readers"),
        F.min(iso_date("out_date")).alias("first_out"),
        F.max(iso_date("return_date")).alias("last_return"))


def book_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the loans of every book id named in the loans batch."""
    return loan_history(_t(spark, data_dir, "loans"))


BOOK_LOAN_HISTORY_SQL = f"""
SELECT book_id, count(*) AS loans, count(DISTINCT reader_id) AS readers,
       min({iso_sql('out_date')}) AS first_out, max({iso_sql('return_date')}) AS last_return
FROM loans GROUP BY book_id
"""


def genre_counts(genres: DataFrame, books: DataFrame) -> DataFrame:
    """Distinct books per genre, zero for genres without books."""
    per_genre = (books.where(F.col("genre_id").isNotNull())
                 .groupBy("genre_id").agg(F.count_distinct("id").alias("books")))
    return (genres.select(F.col("id").alias("genre_id"), "genre")
            .join(per_genre, "genre_id", "left")
            .select("genre_id", "genre", F.coalesce("books", F.lit(0)).cast("long").alias("books")))


def books_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct books of every genre, including empty genres."""
    return genre_counts(_t(spark, data_dir, "genres"), _t(spark, data_dir, "books"))


BOOKS_PER_GENRE_SQL = """
SELECT g.id AS genre_id, g.genre, count(DISTINCT b.id) AS books
FROM genres g LEFT JOIN books b ON b.genre_id = g.id GROUP BY g.id, g.genre
"""


def top_by_count(df: DataFrame, key: str, k: int = 10, count_col: str = "loans") -> DataFrame:
    """Keys whose competition rank by row count is ``k`` or better.

    Counts are aggregated per key; the ``k`` largest counts come from a
    distributed top-k (``orderBy().limit()``), so only ``k`` rows reach one
    task.  Every key tied at the cut is kept, and a key's rank is one plus
    the number of keys with strictly more rows, all of which are among the
    top ``k``.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    top = counts.orderBy(F.col(count_col).desc()).limit(k).select(F.col(count_col).alias("c"))
    cut = top.select(F.min("c")).scalar()
    ranks = (top.select("c").distinct().alias("v")
             .join(top.alias("t"), F.col("t.c") > F.col("v.c"), "left")
             .groupBy(F.col("v.c").alias(count_col))
             .agg((F.count(F.col("t.c")) + 1).cast("int").alias("rank")))
    return counts.where(F.col(count_col) >= cut).join(F.broadcast(ranks), count_col) \
        .select(key, count_col, "rank")


def top_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten readers with the most loan rows, everyone tied at the cut kept."""
    return top_by_count(_t(spark, data_dir, "loans"), "reader_id", 10, "loans")


TOP_READERS_SQL = """
WITH c AS (SELECT reader_id, count(*) AS loans FROM loans GROUP BY reader_id),
r AS (SELECT reader_id, loans, CAST(rank() OVER (ORDER BY loans DESC) AS INTEGER) AS rank FROM c)
SELECT reader_id, loans, rank FROM r WHERE rank <= 10
"""


def approx_distinct_readers_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each book's number of different readers; small counts exact."""
    return distinct_count_estimate(_t(spark, data_dir, "loans"), "book_id", "reader_id", "readers")


# --- joins across the batch --------------------------------------------------------------

def year_gaps(loans: DataFrame, readers: DataFrame) -> DataFrame:
    """Loan year minus the reader's birth year, for each loan and reader row."""
    people = readers.select(F.col("id").alias("reader_id"),
                            iso_date("birth_date").alias("birth_date"))
    joined = loans.select("book_id", "reader_id", iso_date("out_date").alias("out_date")) \
        .join(people, "reader_id")
    gap = (F.year("out_date") - F.year("birth_date")).cast("int")
    return joined.select("book_id", "reader_id", "out_date", gap.alias("year_gap"))


def reader_year_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year of each loan minus its reader's birth year (not an age)."""
    return year_gaps(_t(spark, data_dir, "loans"), _t(spark, data_dir, "readers"))


READER_YEAR_GAP_SQL = f"""
SELECT l.book_id, l.reader_id, {iso_sql('l.out_date')} AS out_date,
       CAST(year({iso_sql('l.out_date')}) - year({iso_sql('r.birth_date')}) AS INTEGER) AS year_gap
FROM loans l JOIN readers r ON r.id = l.reader_id
"""


def labels_for_loans(loans: DataFrame, books: DataFrame) -> DataFrame:
    """'Loan <title> <out> <return>' per loan and matching book row."""
    titles = books.select(F.col("id").alias("book_id"), "title")
    joined = loans.join(titles, "book_id")
    label = F.concat_ws("", F.lit("Loan"), F.lit(" "), F.col("title"), F.lit(" "),
                        F.col("out_date"), F.lit(" "), F.col("return_date"))
    return joined.select("book_id", "reader_id", label.alias("label"))


def loan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each loan with its book's title and its dates."""
    return labels_for_loans(_t(spark, data_dir, "loans"), _t(spark, data_dir, "books"))


LOAN_LABELS_SQL = """
SELECT l.book_id, l.reader_id,
       concat('Loan', ' ', coalesce(b.title, ''), ' ', coalesce(l.out_date, ''), ' ',
              coalesce(l.return_date, '')) AS label
FROM loans l JOIN books b ON b.id = l.book_id
"""


def number_readers(readers: DataFrame) -> DataFrame:
    """Dense new ids 1..n by id and the four texts, NULLs first."""
    order = [F.col(c).asc_nulls_first() for c in READER_COLUMNS]
    return dense_numbers(readers.select(*READER_COLUMNS), order, "new_id")


def assign_reader_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every raw reader row a dense surrogate key in a fixed order."""
    return number_readers(_t(spark, data_dir, "readers")).select("new_id", *READER_COLUMNS)


ASSIGN_READER_IDS_SQL = """
SELECT row_number() OVER (ORDER BY id NULLS FIRST, full_name NULLS FIRST, phone_number NULLS FIRST,
                          adress NULLS FIRST, birth_date NULLS FIRST) AS new_id,
       id, full_name, phone_number, adress, birth_date
FROM readers
"""


def loan_components(loans: DataFrame, books: DataFrame, readers: DataFrame) -> DataFrame:
    """Connected components of books and readers linked by valid loans."""
    from relata.operators.components import bipartite_components

    valid = (loans.join(books.select(F.col("id").alias("book_id")), "book_id", "left_semi")
             .join(readers.select(F.col("id").alias("reader_id")), "reader_id", "left_semi"))
    book_labels, reader_labels = bipartite_components(valid, "book_id", "reader_id")
    return (book_labels.select(F.lit("book").alias("node_kind"), F.col("id").alias("node_id"), "component")
            .unionByName(reader_labels.select(F.lit("reader").alias("node_kind"),
                                              F.col("id").alias("node_id"), "component")))


def loan_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group readers and books into the components their loans connect."""
    return loan_components(_t(spark, data_dir, "loans"), _t(spark, data_dir, "books"),
                           _t(spark, data_dir, "readers"))


BOOK_LOAD_SQL = f"""
WITH b AS (SELECT *, count(*) OVER (PARTITION BY id) AS ids, count(*) OVER (PARTITION BY isbn) AS isbns,
                  {iso_sql('publish_date')} AS pd,
                  EXISTS (SELECT 1 FROM genres g WHERE g.id = books.genre_id) AS known
           FROM books)
SELECT id, title, genre_id, pd AS publish_date, inflows, isbn, cover, publisher, rtf_text,
       available <> 0 AS available
FROM b
WHERE pd IS NOT NULL AND id IS NOT NULL AND title IS NOT NULL AND genre_id IS NOT NULL AND inflows IS NOT NULL
  AND isbn IS NOT NULL AND cover IS NOT NULL AND publisher IS NOT NULL AND rtf_text IS NOT NULL
  AND available IS NOT NULL AND len({width_sql(BOOK_WIDTHS)}) = 0 AND ids < 2 AND isbns < 2 AND known
  AND year(pd) > 1950 AND inflows > 0
"""


def genre_loans(genres: DataFrame, books: DataFrame, loans: DataFrame) -> DataFrame:
    """Loan rows and distinct readers per genre, genres without loans kept.

    A loan counts once for every distinct genre its book id is listed under.
    Loans are first reduced to (book, reader) pairs with a count, so a
    popular book reaches the join as one row per reader, not per loan.
    """
    pairs = loans.groupBy("book_id", "reader_id").agg(F.count(F.lit(1)).alias("n"))
    listed = (books.where(F.col("genre_id").isNotNull())
              .select(F.col("id").alias("book_id"), "genre_id").distinct())
    per_genre = (pairs.join(listed, "book_id").groupBy("genre_id")
                 .agg(F.sum("n").alias("loans"), F.count_distinct("reader_id").alias("readers")))
    return (genres.select(F.col("id").alias("genre_id"), "genre").join(per_genre, "genre_id", "left")
            .select("genre_id", "genre", F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
                    F.coalesce("readers", F.lit(0)).cast("long").alias("readers")))


def genre_loan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each genre is borrowed, and by how many readers."""
    return genre_loans(_t(spark, data_dir, "genres"), _t(spark, data_dir, "books"), _t(spark, data_dir, "loans"))


GENRE_LOAN_COUNTS_SQL = """
WITH bg AS (SELECT DISTINCT id, genre_id FROM books WHERE genre_id IS NOT NULL),
lg AS (SELECT bg.genre_id, l.reader_id FROM loans l JOIN bg ON bg.id = l.book_id)
SELECT g.id AS genre_id, g.genre, count(lg.reader_id) AS loans, count(DISTINCT lg.reader_id) AS readers
FROM genres g LEFT JOIN lg ON lg.genre_id = g.id GROUP BY g.id, g.genre
"""


def peak_holdings(loans: DataFrame) -> DataFrame:
    """The most loans each reader held at the same time.

    A loan is held from its out date until its return date (the return day
    is free again); a loan not yet returned, or whose return date does not
    convert, stays held; a loan returned on or before its out date, or with
    no valid out date, is left out.  Loans are first summed to one change per
    reader and day, so a reader's running sum covers days, not loans.
    """
    conv = conform_loan_rows(loans)
    held = conv.where(F.col("out_date").isNotNull()
                      & (F.col("return_date").isNull() | (F.col("return_date") > F.col("out_date"))))
    events = held.select("reader_id", F.col("out_date").alias("day"), F.lit(1).alias("change")).unionByName(
        held.where(F.col("return_date").isNotNull())
        .select("reader_id", F.col("return_date").alias("day"), F.lit(-1).alias("change")))
    daily = events.groupBy("reader_id", "day").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("reader_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("held", F.sum("change").over(so_far)) \
        .groupBy("reader_id").agg(F.max("held").alias("peak_loans"))


def reader_peak_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most loans each reader held at once, from the loan dates."""
    return peak_holdings(_t(spark, data_dir, "loans"))


READER_PEAK_LOANS_SQL = f"""
WITH c AS (SELECT reader_id, {iso_sql('out_date')} AS o, {iso_sql('return_date')} AS r FROM loans),
v AS (SELECT * FROM c WHERE o IS NOT NULL AND (r IS NULL OR r > o)),
e AS (SELECT reader_id, o AS d, 1 AS delta FROM v UNION ALL SELECT reader_id, r, -1 FROM v WHERE r IS NOT NULL),
s AS (SELECT reader_id, sum(delta) OVER (PARTITION BY reader_id ORDER BY d, delta
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS held FROM e)
SELECT reader_id, CAST(max(held) AS BIGINT) AS peak_loans FROM s GROUP BY reader_id
"""


def overdue_loans(loans: DataFrame, days: int = 30) -> DataFrame:
    """Readers with loans still open ``days`` days or more after they began.

    Days count up to the latest valid out date of the batch.  A loan is open
    if it has no return date at all; a return date that does not convert
    still means returned.  Exact copies of a row are one loan.
    """
    last = loans.select(F.max(iso_date("out_date")).alias("last"))
    opened = (loans.where(F.col("return_date").isNull()).select("book_id", "reader_id", "out_date").distinct()
              .select("reader_id", iso_date("out_date").alias("out")))
    # One row: the latest out date.
    late = opened.join(F.broadcast(last), F.datediff("last", "out") >= days)
    return late.groupBy("reader_id").agg(
        F.count("*").alias("overdue"), F.min("out").alias("oldest_out"),
        F.max(F.datediff("last", "out")).alias("days_out"))


def reader_overdue_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers with loans still open 30 days after they began."""
    return overdue_loans(_t(spark, data_dir, "loans").select(*LOAN_COLUMNS))


READER_OVERDUE_LOANS_SQL = f"""
WITH c AS (SELECT DISTINCT book_id, reader_id, out_date, return_date FROM loans),
d AS (SELECT reader_id, return_date, {iso_sql('out_date')} AS o FROM c),
m AS (SELECT max(o) AS last FROM d)
SELECT reader_id, count(*) AS overdue, min(o) AS oldest_out, CAST(max(last - o) AS INTEGER) AS days_out
FROM d, m WHERE return_date IS NULL AND last - o >= 30 GROUP BY reader_id
"""
