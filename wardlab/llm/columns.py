"""Array column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    collect_set,
    flatten,
    sort_array,
    struct,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), body)[0]


def union_positions(positions: Column) -> Column:
    """Aggregate arrays of positions into their sorted union."""
    return sort_array(array_distinct(flatten(collect_set(positions))))


def positions_to_runs(positions: Column) -> Column:
    """Collapse sorted, distinct positions into maximal `(start, end)` runs, with `end` exclusive."""
    next_positions = transform(positions, lambda position: position + 1)
    return zip_with(
        array_except(positions, next_positions),
        array_except(next_positions, positions),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def coalesce_to_empty_array(col_name: str) -> Column:
    """Replace null arrays, such as those from an outer join, with empty arrays."""
    return coalesce(col_name, array())
