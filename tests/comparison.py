"""Helpers for order-insensitive row comparison with a floating-point tolerance."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return True, tuple(map(_sort_key, value))
    return value is not None, (
        float(f"{value:.6g}") if isinstance(value, float) else value
    )


def _is_close(left, right, tolerance):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-4)
    return left == right


def _table_rows(table):
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_sorted_rows(df):
    """Collect a DataFrame as sorted tuples, converting arrays to tuples and timestamps to UTC."""
    return sorted(_table_rows(df.toArrow()), key=_sort_key)


def assert_rows_equal(df, expected, tolerance=1e-10):
    actual, expected = collect_sorted_rows(df), sorted(
        map(_normalize_value, expected), key=_sort_key
    )
    assert [pair for pair in zip(actual, expected) if not _is_close(*pair, tolerance)][
        :3
    ] == []
    assert len(actual) == len(expected)


def _run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(query).to_arrow_table()


def sql_rows(query, data_dir):
    return _table_rows(_run_sql(query, data_dir))


def assert_matches_sql(df, query, data_dir):
    expected = _run_sql(query, data_dir)
    # The reference queries return timezone-naive UTC timestamps.
    assert (
        df.schema.simpleString().replace("_ntz", "")
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(df, _table_rows(expected))


def shuffled_columns(df):
    """Execute a DataFrame and return the names of all shuffled or broadcast columns, excluding cached subplans."""
    df.collect()
    column_names = set()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if (node_name := node.nodeName()) in ("Exchange", "BroadcastExchange"):
            column_names |= set(node.schema().fieldNames())
        if node_name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return column_names
