"""Memoization for column expressions that are expensive to build."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Result = TypeVar("Result")


def reused(build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize the columns returned by ``build`` per SparkContext. Arguments must be hashable.

    Every operator in an expression costs several JVM calls. For the controller these add up to
    a quarter of a second, which a stream would otherwise spend on every micro-batch.
    """

    @lru_cache(maxsize=64)
    def cached_build(_context: SparkContext, *args: object) -> Result:
        return build(*args)

    @wraps(build)
    def wrapper(*args: object) -> Result:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
