"""Small literal arrays and lookup maps as column expressions."""

from collections.abc import Mapping
from functools import cache
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)


@cache
def text_literals(values: tuple[str, ...]) -> tuple[Column, ...]:
    """Return string literal columns, cached because each takes several JVM calls to build."""
    return tuple(map(lit, values))


def string_array(values: tuple[str, ...]) -> Column:
    """Build a literal array of strings."""
    return array(*text_literals(values))


def translate(key: Column, mapping: Mapping[str, Any]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    lookup = map_from_arrays(string_array(tuple(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup, key)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )
