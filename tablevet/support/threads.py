"""Threading helpers for running the independent Spark jobs of a diagnosis concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cached_property
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 12


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in threads that inherit the caller's job group and context."""
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with instance.__dict__.setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)


class LockedCacheBase:
    """Base class for objects that expose their results through ``locked_cached_property``."""

    spark: SparkSession

    def compute(self, *names: str) -> list[Any]:
        """Evaluate the named properties, running their Spark jobs concurrently."""
        return map_concurrently(self.spark, lambda name: getattr(self, name), names)
