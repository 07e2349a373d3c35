"""Expressions for array columns representing points, sparse vectors and sets."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_max,
    array_min,
    array_position,
    expr,
    from_json,
    greatest,
    lit,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructField, StructType

Points = Sequence[Sequence[float]]


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"


def literal_points(points: Points) -> Column:
    """Build an `array<array<double>>` literal from a small set of points, such as fitted cluster centers."""
    rows_sql = ", ".join(
        f"array({', '.join(map(_double_literal, point))})" for point in points
    )
    return expr(f"CAST(array({rows_sql}) AS array<array<double>>)")


def norm(point: Column | str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(aggregate(point, lit(0.0), lambda acc, x: acc + x * x))


def squared_distances(point_col: str, centers: Points) -> Column:
    """Compute the squared Euclidean distance from the array column `point_col` to each center.

    The sums are unrolled because plain arithmetic supports code generation, unlike `zip_with` and `aggregate`.
    """
    distance_exprs = (
        " + ".join(
            f"pow(`{point_col}`[{i}] - {_double_literal(x)}, 2)"
            for i, x in enumerate(center)
        )
        for center in centers
    )
    return expr(f"CAST(array({', '.join(distance_exprs)}) AS array<double>)")


def array_argmin(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the minimum."""
    return (array_position(values, array_min(values)) - 1).cast("int")


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def jaccard_from_sizes(
    intersection_size: Column, left_size: Column, right_size: Column
) -> Column:
    """Compute Jaccard similarity from set sizes. Return 0 if either set is empty."""
    return intersection_size / greatest(
        left_size + right_size - intersection_size, lit(1)
    )


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity of two deduplicated arrays. Return 0 if either is empty."""
    return jaccard_from_sizes(
        F.size(array_intersect(left, right)), F.size(left), F.size(right)
    )


def sparse_ml_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build an ML `SparseVector` from ascending indices and their values, entirely in the JVM.

    Spark cannot cast a struct to a vector, so the struct is serialized to JSON and parsed back as a vector.
    """
    vector = struct(
        lit(0).alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.cast("array<double>").alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector.alias("vector"))), schema)["vector"]
