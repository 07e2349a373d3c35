"""Row numbering, ranking and running sums that never move a whole table or large group into a single task."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    zeroifnull,
)

from wardlab.plans.storage import Measured, measure

# `monotonically_increasing_id` uses this many low bits for the row index within a partition, with the partition id above.
ROW_BITS = 33


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_column: str,
    within: Sequence[str] = (),
) -> Measured:
    """Add consecutive zero-based row numbers as `output_column`, ordered by `order_by` and restarting per `within` group.

    The rows are sorted by range partitioning and materialized, so a large group spans consecutive partitions. A row's
    number is its index within its group and partition, plus the group's row count in earlier partitions.
    """
    materialized = measure(
        df.orderBy(*within, *order_by).withColumn(
            output_column, monotonically_increasing_id()
        )
    )
    if not within and materialized.rows.rdd.getNumPartitions() <= 1:
        return materialized

    tagged = materialized.rows.withColumns(
        {
            "_group": struct(lit(0), *within),
            "_part": shiftright(output_column, ROW_BITS),
        }
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zeroifnull(F.sum(count("*")).over(preceding_window)) - F.min(output_column)
    offsets = measure(tagged.groupBy("_group", "_part").agg(offset.alias("_shift")))
    joined = tagged.join(offsets.lookup("*"), ["_group", "_part"])
    return replace(
        materialized,
        rows=joined.withColumn(output_column, col(output_column) + col("_shift")).drop(
            "_group", "_part", "_shift"
        ),
    )


def get_top_k(
    df: DataFrame, order_by: Sequence[str | Column], k: int | None
) -> DataFrame:
    """Return the top `k` rows, or all if `k` is None, with a one-based rank in `place`."""
    if k is None:
        return with_row_number(df, order_by, "place").rows.withColumn(
            "place", col("place") + 1
        )
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def get_top_k_per_group(
    df: DataFrame, group_key: str, order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a one-based rank in `place`.

    Spark applies the limit in each partition before the shuffle, so even a large group shuffles only `k` rows per partition.
    """
    rank = row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def with_running_sums(
    df: DataFrame,
    group_key: str,
    position_column: str,
    columns: Sequence[str],
    stretch_size: int = 1 << 18,
) -> DataFrame:
    """Add `running_<column>`: the cumulative sum per group, ordered by the consecutive row numbers in `position_column`.

    Each chunk of `stretch_size` positions is summed in its own window, then offset by the totals of earlier chunks.
    """
    df = df.withColumn("stretch", expr(f"`{position_column}` div {stretch_size}"))
    preceding_window = (
        Window.partitionBy(group_key)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(group_key, "stretch")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            group_key,
            "stretch",
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in columns)
            ).alias("carry"),
        )
    )
    running_window = (
        Window.partitionBy(group_key, "stretch")
        .orderBy(position_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        f"running_{name}": F.sum(name).over(running_window)
        + coalesce(f"carry.{name}", lit(0))
        for name in columns
    }
    return (
        df.join(offsets, [group_key, "stretch"])
        .withColumns(sums)
        .drop("stretch", "carry")
    )
