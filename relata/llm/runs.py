"""Periodic runs: stretches of words that repeat with a fixed period.

A run's words all occur in it at least twice.  Words that are rarer than that
within their stretch of text cannot belong to a run and split it; the parts
are counted anew and split again until nothing changes.  In running text
hardly anything is left, and only the surviving parts are searched for
periods.

Defined results: NULL, empty and blank texts have no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so powers never vanish


def dense_parts(words: np.ndarray, shortest: int) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of the parts in which every word occurs at least twice; words are numbered from 0."""
    open_parts = [(0, len(words))]
    while open_parts:
        start, end = open_parts.pop()
        if end - start < shortest:
            continue
        part = words[start:end]
        if len(part) < len(words):
            part = np.unique(part, return_inverse=True)[1]
        rare = np.flatnonzero(np.bincount(part)[part] < 2)
        if not len(rare):
            yield start, end
            continue
        edges = np.concatenate([[-1], rare, [end - start]])
        long = np.flatnonzero(np.diff(edges) > shortest)
        open_parts += zip((start + edges[long] + 1).tolist(), (start + edges[long + 1]).tolist())


def lag_scan(words: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in one part, by period.

    A run of period q matches itself q words on for at least q words.  Hashes
    of windows half that long, taken at every half, show which lags have such
    a match, so about ``n / q`` windows are compared per lag and few lags are
    read in full.  Windows inside a run of a shorter period are known already.
    """
    n = len(words)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]), dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((words.astype(np.uint64) + np.uint64(1)) * powers[:n], dtype=np.uint64)])
    found: list[tuple[int, int, int]] = []
    # The furthest end of the runs over each word: of all, and of those a window can lie in.
    reached, settled, waiting = np.zeros(n, np.int64), np.zeros(n, np.int64), 0
    for lag in range(1, n // 2 + 1):
        matched = max(lag, shortest - lag)  # words that match at least, in any run of this period
        window = matched // 2
        while waiting < len(found) and found[waiting][2] <= window:
            start, length, _ = found[waiting]
            np.maximum(settled[start:start + length], start + length, out=settled[start:start + length])
            waiting += 1
        at = np.arange(0, n - lag - window + 1, matched - window + 1)
        same = (sums[at + window] - sums[at]) * powers[lag] == sums[at + lag + window] - sums[at + lag]
        at = at[same]
        if not (settled[at] < at + lag + window).any():
            continue
        equal = np.concatenate([[False], words[:-lag] == words[lag:], [False]])
        starts, ends = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2).T
        for start, end in zip(starts.tolist(), (ends + lag).tolist()):
            if end - start >= max(shortest, 2 * lag) and reached[start] < end:
                found.append((start, end - start, lag))
                np.maximum(reached[start:end], end, out=reached[start:end])
    return found


def find_runs(words: list[bytes], shortest: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period.

    A run is at least ``shortest`` words and two periods long, has the
    smallest period that fits it, and reaches as far as the period holds.
    """
    codes = {word: code for code, word in enumerate(dict.fromkeys(words))}
    numbers = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    return sorted(((start + at, length, period) for start, end in dense_parts(numbers, shortest)
                   for at, length, period in lag_scan(numbers[start:end], shortest)), key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that are left when each run keeps only its first period."""
    if not found:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def runs(text: Column, shortest: int = 12) -> Column:
    """The runs of each whole text and the text without their repeats.

    Gives ``struct<runs: array<struct<start, length, period>>, collapsed:
    string>``.  Words are separated by ASCII spaces and numbered from 0;
    ``collapsed`` joins the remaining ones by single spaces and is never NULL.
    """
    span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            spans, left = [], []
            for t in texts:
                words = (t.as_py() or "").encode().split()
                own = find_runs(words, shortest)
                spans.append([dict(zip(("start", "length", "period"), r)) for r in own])
                left.append(b" ".join(collapse(words, own)).decode())
            yield pa.StructArray.from_arrays([pa.array(spans, span), pa.array(left, pa.string())], ["runs", "collapsed"])
    return F.arrow_udf(run, "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")(text)
