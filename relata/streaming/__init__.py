"""Structured Streaming jobs that keep stored tables current as rows arrive.

Each job reads its table as a file stream and records progress in a checkpoint
folder, so a restart after a stop neither loses nor repeats rows.  Payout
jobs keep running totals in Spark's state store and update the months of their
result table that a batch changes.  Loan and book jobs log each batch and
write their tables once they have caught up.
"""
