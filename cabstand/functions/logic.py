"""Helpers for combining boolean column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so it can be safely negated and counted."""
    return coalesce(condition, lit(False))


def first_matching_label(cases: Mapping[str, Column], default: str) -> Column:
    """Return the label of the first true condition, or `default` if none matches."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)
