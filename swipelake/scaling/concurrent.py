"""Concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 5,
) -> list[Result]:
    """Apply ``action`` to all items in a thread pool and return the results in input order.

    The jobs inherit the caller's job group, so cancelling it cancels them. If an action fails,
    its exception is raised once the others have finished.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run unrelated zero-argument actions using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
