"""Memoization for column expressions that are expensive to build.

Each step in building a column is a Py4J call into the JVM, and the rules require thousands.
Without caching, a streaming query would repeat those calls in every micro-batch.
"""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a builder by SparkContext and arguments. Callers must not mutate the result."""

    @lru_cache
    def cached_build(_context: SparkContext, *args) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
