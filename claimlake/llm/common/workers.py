"""Share objects that are expensive to initialise across all tasks on a Python worker."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class WorkerSingleton:
    """A callable for use in tasks that returns ``factory(*arguments)``, lazily initialised once per worker.

    The arguments are broadcast, so they must be plain values of bounded size. The instance is cached
    inside the broadcast value, which the worker retains between tasks.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def __call__(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]

    def release(self) -> None:
        """Unpersist the broadcast arguments on the executors."""
        self._shared.unpersist()
