"""Library batches as streams: loans with quarantine, books loaded continuously.

Whether a row is accepted can depend on rows that arrive later (a repeated
loan key, a shared book id or ISBN).  Each micro-batch is therefore checked
against the rules that depend on a row alone and logged; once a run has caught
up, repeated keys are counted over the log and the accepted and quarantine
tables are written from it, so an early row can still move to quarantine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.dates import is_bad_date_text, iso_date
from relata.operators import audits
from relata.plans.library import BOOK_COLUMNS, BOOK_WIDTHS
from relata.plans.loads import loan_local_reasons, mark_repeated_loans, read_split_loans, split_loans
from relata.session import job_dir, shared_dir
from relata.sources.tables import read_table, table_path, write_table
from relata.streaming.common import file_stream, read_log, write_batch

LOAN_SCHEMA = "book_id long, reader_id long, out_date string, return_date string"
CHECKED_LOAN_SCHEMA = "book_id long, reader_id long, out_date date, return_date date, reasons array<string>"
BOOK_SCHEMA = ("id long, title string, genre_id long, publish_date string, inflows int, isbn string, "
               "cover string, publisher string, rtf_text string, available int")
CHECKED_BOOK_SCHEMA = ("id long, title string, genre_id long, publish_date date, inflows int, isbn string, "
                       "cover string, publisher string, rtf_text string, available boolean, "
                       "f_conversion boolean, f_null boolean, f_width boolean, f_foreign boolean, f_check boolean")


def _log_checked(rows: DataFrame, check: Callable[[DataFrame], DataFrame], out_dir: str) -> None:
    """Log every arriving row as ``check`` returns it, until the stream has caught up."""
    query = (rows.writeStream.foreachBatch(lambda batch, number: write_batch(check(batch), f"{out_dir}/log", number))
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- loans ------------------------------------------------------------------------

def run_loan_quarantine_stream(spark: SparkSession, source: str, books: DataFrame,
                               readers: DataFrame, out_dir: str,
                               files_per_batch: int | None = None) -> None:
    """Validate loans as they arrive, keeping the tables ``loans`` and ``loans_quarantine``."""
    stream = file_stream(spark, source, LOAN_SCHEMA, files_per_batch)
    _log_checked(stream, lambda batch: loan_local_reasons(batch, books, readers), out_dir)
    arrived = read_log(spark, f"{out_dir}/log", CHECKED_LOAN_SCHEMA)
    split_loans(mark_repeated_loans(arrived), f"{out_dir}/loans", f"{out_dir}/loans_quarantine")


def loan_quarantine_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate streaming loans against the book and reader tables."""
    out_dir = out_dir or job_dir(spark, "loan_quarantine_stream")
    run_loan_quarantine_stream(spark, table_path(data_dir, "loans"), read_table(spark, data_dir, "books"),
                               read_table(spark, data_dir, "readers"), out_dir)
    return read_split_loans(spark, f"{out_dir}/loans", f"{out_dir}/loans_quarantine")


# --- books --------------------------------------------------------------------------

def book_local_rules(books: DataFrame, genres: DataFrame) -> DataFrame:
    """Conformed book rows with flags for the rules that depend on the row alone."""
    known = genres.select(F.col("id").alias("__genre")).distinct().withColumn("__known", F.lit(True))
    j = books.join(known, F.col("genre_id") == F.col("__genre"), "left")
    any_null = F.lit(False)
    for c in BOOK_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    publish = iso_date("publish_date")
    year = F.year(publish)
    available = F.when(F.col("available").isNull(), F.lit(None).cast("boolean")) \
        .otherwise(F.col("available") != 0)
    return j.select(
        "id", "title", "genre_id", publish.alias("publish_date"), "inflows", "isbn", "cover",
        "publisher", "rtf_text", available.alias("available"),
        is_bad_date_text("publish_date").alias("f_conversion"), any_null.alias("f_null"),
        (F.size(audits.too_wide(BOOK_WIDTHS)) > 0).alias("f_width"),
        (F.col("genre_id").isNotNull() & F.col("__known").isNull()).alias("f_foreign"),
        F.coalesce(~((year > 1950) & (F.col("inflows") > 0)), F.lit(False)).alias("f_check"))


def run_book_load_stream(spark: SparkSession, source: str, genres: DataFrame, out_dir: str,
                         files_per_batch: int | None = None) -> None:
    """Load arriving books into the table ``books``, rule breakers into ``books_quarantine``."""
    stream = file_stream(spark, source, BOOK_SCHEMA, files_per_batch)
    _log_checked(stream, lambda batch: book_local_rules(batch, genres), out_dir)
    shared_dir(spark)
    verdicts = book_verdicts(read_log(spark, f"{out_dir}/log", CHECKED_BOOK_SCHEMA)).checkpoint()
    write_table(verdicts.where(F.size("reasons") == 0).drop("reasons"), f"{out_dir}/books")
    write_table(verdicts.where(F.size("reasons") > 0), f"{out_dir}/books_quarantine")


def book_verdicts(books: DataFrame) -> DataFrame:
    """Books with the names of the rules they break, ids and ISBNs judged over all rows.

    A missing id or ISBN breaks the rule on NULLs and is not counted as shared.
    """
    for key in ("id", "isbn"):
        shared = audits.key_copies(books.where(F.col(key).isNotNull()), [key]) \
            .select(F.col(key).alias(f"__{key}"))
        books = books.join(shared, F.col(key) == F.col(f"__{key}"), "left")
    broken = {"conversion": F.col("f_conversion"), "not_null": F.col("f_null"), "width": F.col("f_width"),
              "primary_key": F.col("__id").isNotNull(), "unique": F.col("__isbn").isNotNull(),
              "foreign_key": F.col("f_foreign"), "check": F.col("f_check")}
    reasons = F.array_compact(F.array(*[F.when(flag, F.lit(rule)) for rule, flag in broken.items()]))
    return books.select(*BOOK_COLUMNS, reasons.alias("reasons"))


def book_load_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load streaming book rows into the declared books table; return it."""
    out_dir = out_dir or job_dir(spark, "book_load_stream")
    run_book_load_stream(spark, table_path(data_dir, "books"), read_table(spark, data_dir, "genres"), out_dir)
    return spark.read.parquet(f"{out_dir}/books")
