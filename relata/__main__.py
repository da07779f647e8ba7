"""Run one job from the command line.

    python -m relata relata.plans.ledgers:payout_reconciliation /data/tables --out /data/reports/recon
    python -m relata relata.plans.firm:laptop_matching_pairs /data/tables --show 20

The job is named by module and function; it is called with the session and
the folder holding ``<table>.parquet`` files.  The result is written as
Parquet to ``--out`` or shown on the console.
"""

from __future__ import annotations

import argparse
import importlib

from relata.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="relata", description="Run one relata job.")
    parser.add_argument("job", help="module:function, e.g. relata.plans.ledgers:payout_reconciliation")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this path (overwritten)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), function_name)
    spark = build_session(args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
