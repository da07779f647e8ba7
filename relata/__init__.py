"""relata: relational analytics and data-quality jobs on Spark.

The library reconciles payout ledgers, answers catalogue questions about a
computer firm, audits and loads library and laboratory tables, splits and
searches delimited text, assigns surrogate keys and keeps streaming results
current.  Every job is a DataFrame plan built from Spark's own expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
