"""State that Python workers keep between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

State = TypeVar("State")

_BATCH_ROWS = "1000"


def small_batches(spark: SparkSession) -> None:
    """Let this session hand documents to Python workers a thousand at a time.

    Spark's default of 10,000 whole documents takes hundreds of megabytes per
    worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", _BATCH_ROWS)


@lru_cache(maxsize=1)
def worker_state(make: Callable[..., State], *key: Hashable) -> State:
    """``make(*key)``, kept for this worker's next tasks until another state is asked for.

    A worker serves many operators in turn.  One slot for all of them means
    that the tables of an earlier operator are freed.
    """
    return make(*key)


def release_state() -> None:
    """Free the state an earlier operator left in this worker; operators without state call it when a task starts."""
    worker_state.cache_clear()
    pa.default_memory_pool().release_unused()
