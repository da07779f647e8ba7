"""Streams fed file by file, stopped and restarted, equal the batch jobs."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQueryListener

from relata.plans import ledgers
from relata.streaming import payouts
from tests.compare import diff, rows_of_spark


def slices(path, parts, shuffle=False):
    table = pq.read_table(path)
    order = pc.sort_indices(table, [("recorded_at", "ascending")])
    table = table.take(order)
    if shuffle:
        table = table.take(list(range(table.num_rows))[::-1])
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def feed(folder, name, pieces):
    os.makedirs(folder, exist_ok=True)
    for i, piece in pieces:
        pq.write_table(piece, f"{folder}/{name}-{i:03d}.parquet")


@pytest.mark.parametrize("shuffle", [False, True])
def test_totals_stream_survives_restart(spark, sf001, scratch, shuffle):
    pieces = list(enumerate(slices(f"{sf001}/outcome.parquet", 4, shuffle)))
    src, out = f"{scratch}/src", f"{scratch}/out"
    feed(src, "outcome", pieces[:2])
    payouts.run_totals_stream(spark, src, out, files_per_batch=1)
    feed(src, "outcome", pieces[2:])
    payouts.run_totals_stream(spark, src, out, files_per_batch=1)
    payouts.run_totals_stream(spark, src, out, files_per_batch=1)
    got = rows_of_spark(payouts.read_totals(spark, out))
    want = rows_of_spark(ledgers.daily_itemised_totals(spark, sf001))
    assert diff(got, want) == ""


def test_reconciliation_stream_survives_restart(spark, sf001, scratch):
    items = list(enumerate(slices(f"{sf001}/outcome.parquet", 3)))
    days = list(enumerate(slices(f"{sf001}/outcome_o.parquet", 3)))
    isrc, dsrc, out = f"{scratch}/items", f"{scratch}/days", f"{scratch}/out"
    feed(isrc, "outcome", items[:1])
    feed(dsrc, "outcome_o", days[:2])
    payouts.run_reconciliation_stream(spark, isrc, dsrc, out, files_per_batch=1)
    feed(isrc, "outcome", items[1:])
    feed(dsrc, "outcome_o", days[2:])
    payouts.run_reconciliation_stream(spark, isrc, dsrc, out, files_per_batch=1)
    got = rows_of_spark(payouts.read_reconciliation(spark, out))
    want = rows_of_spark(ledgers.payout_reconciliation(spark, sf001))
    assert diff(got, want) == ""


def test_reconciliation_stream_does_not_repeat_its_aggregation_to_write(spark, scratch):
    class Updates(StreamingQueryListener):
        rows = 0

        def onQueryStarted(self, event):
            pass

        def onQueryProgress(self, event):
            self.rows += sum(s.numRowsUpdated for s in event.progress.stateOperators)

        def onQueryTerminated(self, event):
            pass

    day = dt.date(2020, 1, 1)
    spark.createDataFrame([(i, i % 5, day, Decimal(1), None) for i in range(20)],
                          payouts.ITEMISED_SCHEMA).write.parquet(f"{scratch}/items")
    spark.createDataFrame([(p, day, Decimal(4), None) for p in (0, 0, 1, 7)],
                          payouts.DAILY_SCHEMA).write.parquet(f"{scratch}/days")
    updates = Updates()
    spark.streams.addListener(updates)
    try:
        payouts.run_reconciliation_stream(spark, f"{scratch}/items", f"{scratch}/days", f"{scratch}/out")
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    finally:
        spark.streams.removeListener(updates)
    assert updates.rows == 2 * 6  # once for each side of the join
    assert payouts.read_reconciliation(spark, f"{scratch}/out").count() == 7


def plain_slices(path, parts):
    table = pq.read_table(path)
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def test_loan_stream_moves_early_rows_to_quarantine(spark, sf001, scratch):
    from relata.plans import loads
    from relata.sources.tables import read_table
    from relata.streaming import library as streams

    pieces = list(enumerate(plain_slices(f"{sf001}/loans.parquet", 3)))
    src, out = f"{scratch}/loans", f"{scratch}/out"
    books, readers = read_table(spark, sf001, "books"), read_table(spark, sf001, "readers")
    feed(src, "loans", pieces[:1])
    streams.run_loan_quarantine_stream(spark, src, books, readers, out, files_per_batch=1)
    feed(src, "loans", pieces[1:])
    streams.run_loan_quarantine_stream(spark, src, books, readers, out, files_per_batch=1)
    got = rows_of_spark(loads.read_split_loans(spark, f"{out}/loans", f"{out}/loans_quarantine"))
    want = rows_of_spark(loads.quarantine_bad_loans(spark, sf001, f"{scratch}/batch"))
    assert diff(got, want) == ""


def test_book_stream_equals_whole_batch_rules(spark, sf001, scratch):
    from relata.plans import library
    from relata.sources.tables import read_table
    from relata.streaming import library as streams
    from tests.compare import duck, rows_of_duck

    pieces = list(enumerate(plain_slices(f"{sf001}/books.parquet", 3)))
    src, out = f"{scratch}/books", f"{scratch}/out"
    genres = read_table(spark, sf001, "genres")
    feed(src, "books", pieces[:2])
    streams.run_book_load_stream(spark, src, genres, out, files_per_batch=1)
    feed(src, "books", pieces[2:])
    streams.run_book_load_stream(spark, src, genres, out, files_per_batch=1)
    loaded, refused = spark.read.parquet(f"{out}/books"), spark.read.parquet(f"{out}/books_quarantine")
    assert loaded.count() + refused.count() == spark.read.parquet(f"{sf001}/books.parquet").count()
    want = rows_of_duck(duck(sf001), library.BOOK_LOAD_SQL)
    assert len(want) > 0
    assert diff(rows_of_spark(loaded), want) == ""


def test_book_stream_quarantines_an_early_row_when_its_isbn_repeats(spark, scratch):
    import pyarrow as pa

    from relata.streaming import library as streams

    schema = pa.schema([("id", pa.int64()), ("title", pa.string()), ("genre_id", pa.int64()),
                        ("publish_date", pa.string()), ("inflows", pa.int32()), ("isbn", pa.string()),
                        ("cover", pa.string()), ("publisher", pa.string()), ("rtf_text", pa.string()),
                        ("available", pa.int32())])
    # Two made-up books sharing one invented ISBN.
    first = pa.Table.from_pylist([dict(id=1, title="T", genre_id=1, publish_date="2001-01-01", inflows=1,
                                       isbn="X-1", cover="c", publisher="p", rtf_text="r", available=1)], schema)
    second = pa.Table.from_pylist([dict(id=2, title="U", genre_id=1, publish_date="2002-01-01", inflows=1,
                                        isbn="X-1", cover="c", publisher="p", rtf_text="r", available=0)], schema)
    genres = spark.createDataFrame([(1, "g")], "id long, genre string")
    src, out = f"{scratch}/books", f"{scratch}/out"
    feed(src, "books", [(0, first)])
    streams.run_book_load_stream(spark, src, genres, out)
    assert spark.read.parquet(f"{out}/books").count() == 1
    feed(src, "books", [(1, second)])
    streams.run_book_load_stream(spark, src, genres, out)
    reasons = sorted(tuple(r["reasons"]) for r in spark.read.parquet(f"{out}/books_quarantine").collect())
    assert spark.read.parquet(f"{out}/books").count() == 0
    assert reasons == [("unique",), ("unique",)]


def test_loan_stream_retracts_an_accepted_row_when_its_key_repeats(spark, scratch):
    import pyarrow as pa

    from relata.plans import loads
    from relata.streaming import library as streams

    # Made-up loans: one key arriving three times over three batches.
    schema = pa.schema([("book_id", pa.int64()), ("reader_id", pa.int64()),
                        ("out_date", pa.string()), ("return_date", pa.string())])
    rows = [(1, 1, "2021-01-01", "2021-01-05"), (1, 1, "2021-02-01", "2021-02-05"),
            (1, 1, "2021-03-01", None), (2, 1, "2021-01-01", "2021-01-02")]
    books = spark.createDataFrame([(1,), (2,)], "id long")
    readers = spark.createDataFrame([(1,)], "id long")
    src, out = f"{scratch}/loans", f"{scratch}/out"

    def verdicts():
        return sorted((r["book_id"], r["out_date"].isoformat(), tuple(r["reasons"]))
                      for r in loads.read_split_loans(spark, f"{out}/loans", f"{out}/loans_quarantine").collect())

    feed(src, "loans", [(0, pa.Table.from_pylist([dict(zip(schema.names, rows[0])),
                                                  dict(zip(schema.names, rows[3]))], schema))])
    streams.run_loan_quarantine_stream(spark, src, books, readers, out)
    assert verdicts() == [(1, "2021-01-01", ()), (2, "2021-01-01", ())]
    feed(src, "loans", [(1, pa.Table.from_pylist([dict(zip(schema.names, rows[1]))], schema))])
    feed(src, "loans", [(2, pa.Table.from_pylist([dict(zip(schema.names, rows[2]))], schema))])
    streams.run_loan_quarantine_stream(spark, src, books, readers, out, files_per_batch=1)
    assert verdicts() == [(1, "2021-01-01", ("duplicate_key",)), (1, "2021-02-01", ("duplicate_key",)),
                          (1, "2021-03-01", ("bad_return_date", "duplicate_key")), (2, "2021-01-01", ())]
