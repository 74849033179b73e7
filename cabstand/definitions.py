"""Reference SQL definitions of each query, in DuckDB's dialect.

The `.sql` files live next to the code they describe. They favour readability over performance, and
the tests validate each query against its file. `{{package/name}}` references another file's query.
"""

from __future__ import annotations

import re
from importlib import resources
from importlib.resources.abc import Traversable


def load_definition(name: str) -> str:
    """Load the SQL for `<package>/<name>`, which reads views named after a data folder's tables."""
    return expand_references(_get_sql_file(name).read_text("utf-8"))


def has_definition(name: str) -> bool:
    return _get_sql_file(name).is_file()


def expand_references(sql: str) -> str:
    """Inline each `{{package/name}}` reference as a subquery."""
    return re.sub(
        r"\{\{(\w+/\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", sql
    )


def _get_sql_file(name: str) -> Traversable:
    return resources.files("cabstand").joinpath(f"{name}.sql")
