"""Plan shapes: no Python evaluation, no product of two tables, no
single-partition window over table rows."""

import datetime as dt

import pytest

from relata.operators.monthly import newest_by_key
from relata.plans import equipment, firm, ledgers, library, names


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [ledgers.payout_reconciliation, ledgers.point_leader_counts, firm.laptop_matching_pairs,
        firm.pc_not_laptop_makers, firm.printer_makers_min_ram_pc, library.audit_loan_refs,
        library.top_readers, library.book_loan_history, equipment.lab_inventory,
        names.split_reader_names, names.reader_name_suffix]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian(spark, sf001, job):
    plan = physical(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = physical(ledgers.late_payout_counts(spark, sf001))
    assert "ReadSchema: struct<point:int,date:date,recorded_at:timestamp>" in plan


def test_numbering_gathers_only_partition_counts(spark, sf001):
    # The one single-partition exchange carries one count per partition,
    # never the table's rows.
    lines = physical(ledgers.global_payout_numbering(spark, sf001)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[__relata_part" in lines[i + 1]


def test_filters_reach_the_scan(spark, sf001):
    plan = physical(equipment.audit_inventory_pattern(spark, sf001))
    assert "PushedFilters: [IsNotNull(inventory_number)" in plan
    plan = physical(firm.pcs_above_laptop_minimum(spark, sf001))
    assert "IsNotNull(price)" in plan


def test_totals_combine_map_side(spark, sf001):
    plan = physical(ledgers.daily_itemised_totals(spark, sf001))
    assert "partial_sum(out" in plan and "partial_count(1)" in plan


def test_key_audit_ships_only_keys(spark, sf001):
    plan = physical(library.audit_reader_key(spark, sf001))
    assert "ReadSchema: struct<id:bigint>" in plan


def test_peak_loans_sum_days_before_the_window(spark, sf001):
    plan = physical(library.reader_peak_loans(spark, sf001))
    assert "partial_sum(change" in plan[plan.index("Window"):]
    assert "Pandas" not in plan


def test_newest_rows_need_one_shuffle_and_one_sort(spark):
    may, june = dt.date(2020, 5, 31), dt.date(2020, 6, 1)
    logged = spark.createDataFrame(
        [(1, may, "a", "01"), (1, may, "b", "02"), (1, may, "b", "02"), (1, may, None, "02"), (1, june, "c", "01"),
         (None, june, "d", "01"), (None, june, "e", "03"), (2, None, "f", "01"), (2, None, "g", "02"), (None, None, "h", "01")],
        "point int, date date, text string, batch string")
    newest = newest_by_key(logged, ["date", "point"])
    assert sorted(map(str, newest.select("point", "month", "text").collect())) == sorted(
        f"Row(point={p}, month={m!r}, text={t!r})" for p, m, t in [
            (1, "2020-05", "b"), (1, "2020-05", "b"), (1, "2020-05", None), (1, "2020-06", "c"),
            (None, "2020-06", "e"), (2, "none", "g"), (None, "none", "h")])
    plan = physical(newest.sortWithinPartitions("month"))  # as a table by month is written
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1
