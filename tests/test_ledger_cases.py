"""Reconciliation on a hand-built pair of ledgers (made-up payouts)."""

import datetime as dt
from decimal import Decimal

import pytest

from relata.plans import ledgers

D1, D2, D3 = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)


@pytest.fixture(scope="module")
def books(spark):
    daily = spark.createDataFrame(
        [(1, D1, Decimal(100)), (1, D2, Decimal(50)), (1, D3, Decimal(70)), (2, D1, Decimal(10)),
         (3, D1, None)], "point int, date date, out decimal(19,4)")
    itemised = spark.createDataFrame(
        [(1, D1, Decimal(30)), (1, D1, Decimal(40)), (1, D2, Decimal(30)), (1, D2, Decimal(30)),
         (1, D3, Decimal(70)), (2, D2, Decimal(5)), (3, D1, Decimal(8))],
        "point int, date date, out decimal(19,4)")
    return daily, itemised


def test_reconcile(books):
    got = sorted((tuple(r) for r in ledgers.reconcile(*books).collect()), key=str)
    want = sorted([(1, D1, "once a day"), (1, D2, "more than once a day"), (1, D3, "both"),
                   (-1, None, "No match"), (-1, D2, "No match"), (3, D1, "No match")], key=str)
    assert got == want


def test_reconcile_as_zero(books):
    got = sorted((tuple(r) for r in ledgers.reconcile_as_zero(*books).collect()), key=str)
    want = sorted([(1, D1, "once a day"), (1, D2, "more than once a day"), (1, D3, "both"),
                   (2, D1, "once a day"), (2, D2, "more than once a day"),
                   (3, D1, "more than once a day")], key=str)
    assert got == want


def test_reconciliation_is_newest_first(spark, sf001):
    dates = [r["date"] for r in ledgers.payout_reconciliation(spark, sf001).collect()]
    present = [d for d in dates if d is not None]
    assert present == sorted(present, reverse=True)
    assert all(d is None for d in dates[len(present):])


def test_leader_counts_only_matched_rows(books):
    got = {r["point"]: tuple(r)[1:] for r in ledgers.leader_counts(*books).collect()}
    assert got == {1: (1, 1, 1, 0), 3: (0, 0, 0, 1)}


def test_anomalies_skip_flat_weekdays(spark):
    # Made-up ledger: point 1 pays the same every Monday, point 2 has one outlier.
    mondays = [D1 + dt.timedelta(days=7 * i + 5) for i in range(12)]
    rows = [(1, d, Decimal(10)) for d in mondays]
    rows += [(2, d, Decimal(10 + i % 2)) for i, d in enumerate(mondays)] + [(2, mondays[-1] + dt.timedelta(days=7),
                                                                             Decimal(500))]
    itemised = spark.createDataFrame(rows, "point int, date date, out decimal(19,4)")
    got = [(r["point"], r["total"]) for r in ledgers.weekday_anomalies(itemised).collect()]
    assert got == [(2, Decimal("500.0000"))]
