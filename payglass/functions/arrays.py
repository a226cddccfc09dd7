"""Small helpers around Spark's higher-order functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    create_map,
    get,
    lit,
    transform,
    try_element_at,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it in generators and lambdas."""
    return get(transform(array(value), lambda bound_value: body(bound_value)), 0)


def first_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies the predicate, or null."""
    return get(F.filter(values, lambda value: predicate(value)), 0)


def select_by_key(key: Column, choices: Mapping) -> Column:
    """Return the column or constant that ``choices`` maps the key to. Only the matching branch is evaluated."""
    return coalesce(
        *(when(key == value, choice) for value, choice in choices.items()), lit(None)
    )


def look_up(key: Column, mapping: Mapping) -> Column:
    """Look up the key in a small mapping of constants, returning null if it is missing."""
    entries = [lit(part) for entry in mapping.items() for part in entry]
    return (
        try_element_at(create_map(*entries), key)
        if entries
        else lit(None).cast("string")
    )
