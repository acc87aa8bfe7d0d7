"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Result]
) -> list[Result]:
    """Return `func(item)` for each item, in order. Errors are raised after all calls finish."""
    return [future.result() for _, future in _run_in_threads(spark, items, func)]


def run_and_collect_errors(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], object]
) -> dict[Item, Exception]:
    """Call `func` on each item and return a mapping of failed items to their exceptions."""
    return {
        item: future.exception()
        for item, future in _run_in_threads(spark, items, func)
        if future.exception()
    }


def _run_in_threads(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Result]
) -> list[tuple[Item, Future[Result]]]:
    # The wrapper propagates the caller's job group and scheduler pool to the worker thread.
    with ThreadPoolExecutor() as pool:
        return [
            (item, pool.submit(inheritable_thread_target(spark)(func), item))
            for item in items
        ]
