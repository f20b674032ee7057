"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently to make use of idle cores, and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [_submit_action(pool, spark, action) for action in actions]
        return [future.result() for future in futures]


def run_with_prefetch(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], n_ahead: int = 3
) -> Iterator[Any]:
    """Yield the actions' results in order, prefetching up to ``n_ahead`` in the background."""
    with ThreadPoolExecutor(max_workers=n_ahead) as pool:
        futures = deque()
        for action in actions:
            futures.append(_submit_action(pool, spark, action))
            if len(futures) > n_ahead:
                yield futures.popleft().result()
        yield from (future.result() for future in futures)


def _submit_action(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], Any]
) -> Future:
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
