"""Strict parsers for string fields in raw extracts. Malformed input returns null instead of failing the job."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    left,
    lit,
    regexp_substr,
    replace,
    try_to_timestamp,
    when,
)

ISO_INSTANT = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d(?:\d\d)?)\z"
LEADING_NUMBER = r"^-?(?:\d+\.?\d*|\.\d+)(?:E-?\d+)?"
INTEGER_PATTERN = r"^[+-]?\d+\z"


def is_present(*columns: str) -> Column:
    """Check that all given string columns are non-null and non-empty. The result is never null."""
    return expr(
        " AND ".join(f"(`{name}` IS NOT NULL AND `{name}` <> '')" for name in columns)
    )


def sql_text(value: str) -> str:
    """Escape and quote `value` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Build the equivalent of `Column.isin` for strings, using one JVM call instead of several per value."""
    return expr(f"`{column}` IN ({', '.join(map(sql_text, values))})")


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def parse_instant(text: Column, pattern: str | None = None) -> Column:
    """Parse a timestamp using `pattern`, or by default as `yyyy-MM-ddTHH:mm:ss` followed by a UTC offset.

    The default format accepts `Z` or a signed `hh` or `hhmm` offset. The entire string must be a valid
    timestamp: month 13 does not roll over into the next year.
    """
    if pattern is not None:
        return try_to_timestamp(text, lit(pattern))
    return when(text.rlike(ISO_INSTANT), text.try_cast("timestamp_ltz"))


def parse_leading_number(text: Column) -> Column:
    """Parse a leading US-formatted number: `1,234.5 H` returns 1234.5, while `<0.1` and `+4` return null."""
    return regexp_substr(replace(text, lit(",")), lit(LEADING_NUMBER)).try_cast(
        "double"
    )


def parse_whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as `data_type`. Return null for `9.0`, blanks or overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` so that filters on it are not pushed below the `select` that computes it.

    Catalyst inlines an aliased expression into every filter it pushes down, which would evaluate an expensive
    parser twice per row. Filters on generator output cannot be pushed down, so a one-element `explode` prevents this.
    """
    return explode(array(value))


def icd9_category(code: Column) -> Column:
    """Extract the category of an undotted ICD-9 code: four characters for external causes (`E`), otherwise three."""
    return left(code, when(code.startswith("E"), 4).otherwise(3))
