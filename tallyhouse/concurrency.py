"""Submit independent Spark jobs concurrently so that straggler tasks don't leave executors idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import cached_property
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 16

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item in threads that inherit the caller's context, job group and scheduler pool."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def get_concurrently(spark: SparkSession, owner: Lazy, *names: str) -> list[Any]:
    """Evaluate the named `once` attributes of `owner` concurrently and return their values."""
    return map_concurrently(spark, lambda name: getattr(owner, name), names)


class Lazy:
    """Base class for objects that use `once`.

    Cached values outlive the first caller, so they are computed in the context captured at construction.
    """

    def __init__(self) -> None:
        self.context = copy_context()


class once(cached_property):
    """Thread-safe cached property. One thread computes the value while the others wait for its result or exception."""

    def __get__(self, instance: Lazy | None, owner: type | None = None) -> Any:
        if instance is None:
            return self
        future_key = f"_building_{self.attrname}"
        future = Future()
        if (in_flight := vars(instance).setdefault(future_key, future)) is not future:
            return in_flight.result()
        try:
            future.set_result(
                instance.context.copy().run(super().__get__, instance, owner)
            )
        except BaseException as error:
            future.set_exception(error)
        del vars(instance)[future_key]
        return future.result()
