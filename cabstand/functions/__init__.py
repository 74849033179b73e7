"""Column expressions. All use Spark's built-in functions, so they run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def built_once(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Memoize an expensive expression builder per Spark context.

    Each expression node takes several Py4J calls, so building the trip rules and features takes
    longer than running a small batch.
    """

    @lru_cache(maxsize=16)
    def cached_build(context: SparkContext, *args, **kwargs) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
