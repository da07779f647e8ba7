"""Jobs without a single right answer, checked against exact computations."""

import math

import duckdb
import numpy as np
import pytest

from relata.plans import firm, ledgers, library


def test_active_days_within_tolerance(spark, sf001):
    got = {r["point"]: r["active_days"] for r in ledgers.approx_active_days_per_point(spark, sf001).collect()}
    exact = dict(duckdb.sql(f"SELECT point, count(DISTINCT date) FROM '{sf001}/outcome.parquet' "
                            "WHERE point IS NOT NULL GROUP BY point").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[p] - exact[p]) / exact[p] for p in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_readers_within_tolerance_and_exact_when_small(spark, sf001):
    got = {r["book_id"]: r["readers"] for r in library.approx_distinct_readers_per_book(spark, sf001).collect()}
    exact = dict(duckdb.sql(f"SELECT book_id, count(DISTINCT reader_id) FROM '{sf001}/loans.parquet' "
                            "GROUP BY book_id").fetchall())
    assert set(got) == set(exact)
    for book, n in exact.items():
        if n <= 100:
            assert got[book] == n
        else:
            assert abs(got[book] - n) <= 0.10 * n


def test_payout_quantiles_within_rank_tolerance(spark, sf001):
    rows = duckdb.sql(f"SELECT point, out FROM '{sf001}/outcome.parquet' "
                      "WHERE point IS NOT NULL AND out IS NOT NULL").fetchall()
    by_point = {}
    for p, v in rows:
        by_point.setdefault(p, []).append(v)
    got = ledgers.approx_payout_quantiles(spark, sf001).collect()
    assert {r["point"] for r in got} == set(by_point)
    for r in got:
        values = sorted(by_point[r["point"]])
        n = len(values)
        assert r["payouts"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_loan_components_match_union_find(spark, sf001):
    edges = duckdb.sql(f"""
        SELECT DISTINCT l.book_id, l.reader_id FROM '{sf001}/loans.parquet' l
        WHERE l.book_id IN (SELECT id FROM '{sf001}/books.parquet')
          AND l.reader_id IN (SELECT id FROM '{sf001}/readers.parquet')""").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for b, r in edges:
        a, c = find(("book", b)), find(("reader", r))
        if a != c:
            parent[a] = c
    smallest = {}
    for node in parent:
        if node[0] == "reader":
            root = find(node)
            smallest[root] = min(smallest.get(root, node[1]), node[1])
    want = {node: smallest[find(node)] for node in parent}
    got = {(r["node_kind"], r["node_id"]): r["component"]
           for r in library.loan_graph_components(spark, sf001).collect()}
    assert got == want


def test_price_model_on_stored_laptops(spark, sf001):
    rows = duckdb.sql(f"SELECT CAST(price AS DOUBLE), speed, ram, hd, screen FROM '{sf001}/laptops.parquet' "
                      "WHERE price IS NOT NULL AND speed IS NOT NULL AND ram IS NOT NULL "
                      "AND hd IS NOT NULL AND screen IS NOT NULL").fetchall()
    data = np.array(rows, dtype=float)
    design = np.column_stack([np.ones(len(data)), data[:, 1:]])
    want = np.linalg.lstsq(design, data[:, 0], rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in firm.laptop_price_model(spark, sf001).collect()}
    for name, w in zip(["intercept", "speed", "ram", "hd", "screen"], want):
        assert got[name] == pytest.approx(w, rel=1e-6, abs=1e-6)


def test_forecast_is_the_weekday_mean_of_recent_weeks(spark, sf001):
    got = {(r["point"], r["date"]): r["forecast_total"] for r in ledgers.payout_forecast(spark, sf001).collect()}
    want = duckdb.sql(f"""
        WITH o AS (SELECT * FROM '{sf001}/outcome.parquet'),
        m AS (SELECT max(date) AS last FROM o),
        f AS (SELECT p.point, CAST(m.last + INTERVAL (d) DAY AS DATE) AS date
              FROM (SELECT DISTINCT point FROM o WHERE point IS NOT NULL) p, m, range(1, 8) r(d)),
        s AS (SELECT point, dayofweek(date) AS wd, sum(coalesce(out, 0)) AS s FROM o, m
              WHERE point IS NOT NULL AND date > m.last - INTERVAL 56 DAY GROUP BY ALL)
        SELECT f.point, f.date, CAST(coalesce(s.s, 0) / 8 AS DECIMAL(29,4))
        FROM f LEFT JOIN s ON s.point = f.point AND s.wd = dayofweek(f.date)""").fetchall()
    assert len(got) == len(want)
    for p, d, v in want:
        assert float(got[(p, d)]) == pytest.approx(float(v), abs=2e-4)
