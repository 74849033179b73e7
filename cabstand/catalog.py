"""Registry of queries by name. A query is a public function defined in a `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

TOPICS = (
    "sources",
    "sinks",
    "plans",
    "trips",
    "reports",
    "quality",
    "maintenance",
    "analytics",
    "sketches",
    "graph",
    "models",
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the queries for one of the `TOPICS`, in definition order."""
    module = import_module(f"cabstand.{topic}.queries")
    functions = {
        name: value for name, value in vars(module).items() if inspect.isfunction(value)
    }
    return {
        name: function
        for name, function in functions.items()
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
