"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> list[Result]:
    """Run ``action`` on the items concurrently, so straggler tasks do not leave the cluster idle.

    The actions inherit the caller's job group and scratch scope. All of them finish before the
    first failure is raised.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
