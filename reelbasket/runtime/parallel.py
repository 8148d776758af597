"""Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in threads and return their results in order.

    Threads inherit the caller's job group, and tables they stage are cleaned up by the caller.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def run_for_each_key(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run ``action`` concurrently for a small number of keys, such as a job's table names."""
    keys = list(keys)
    return dict(
        zip(keys, run_in_parallel(spark, *(partial(action, key) for key in keys)))
    )
