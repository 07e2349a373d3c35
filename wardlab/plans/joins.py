"""Skewed many-to-many joins that salt hot keys to bound the work per salted key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, pmod

from wardlab.plans.storage import Measured, measure

SLICE_ROWS = 4096

# Duplicates of a row are grouped into buckets, sized so that about this many fill a slice.
BUCKETS_PER_SLICE = 8

_SALT_COLUMNS = ["left_slice", "right_slice"]
_SLICE_COUNT_COLUMNS = ["left_slices", "right_slices"]
_OPPOSITE_SIDE = {"left": "right", "right": "left"}


def _find_hot_keys(
    left: DataFrame, right: DataFrame, key: str, slice_rows: int
) -> Measured:
    """Return keys present on both sides with more than `slice_rows` rows on either, and each side's slice count."""
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    return measure(
        tagged_keys.groupBy(key)
        .agg(
            expr(f"int(ceil(count_if(is_left) / {slice_rows})) AS left_slices"),
            expr(f"int(ceil(count_if(NOT is_left) / {slice_rows})) AS right_slices"),
        )
        .filter(
            "least(left_slices, right_slices) > 0 AND greatest(left_slices, right_slices) > 1"
        )
    )


def _shuffle_join(
    left: DataFrame, right: DataFrame, keys: list[str], n_tasks: int
) -> DataFrame:
    return left.repartition(n_tasks, *keys).join(
        right.repartition(n_tasks, *keys), keys
    )


def _build_salt_columns(side: str, salt_hash: Column) -> list[Column]:
    """Return salt columns that assign a row's slice from `salt_hash` and replicate it to all slices of the other side."""
    return [
        pmod(salt_hash, coalesce(f"{side}_slices", lit(1)))
        .cast("int")
        .alias(f"{side}_slice"),
        expr(
            f"explode(sequence(0, coalesce({_OPPOSITE_SIDE[side]}_slices, 1) - 1)) AS {_OPPOSITE_SIDE[side]}_slice"
        ),
    ]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    n_tasks: int | None = None,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Inner join on `key`, which must be the only shared column. For duplicate rows, see `salted_join_with_duplicates`.

    Adaptive query execution splits skewed data by byte size, but a key's join cost is the product of its two row counts.
    A key with more than `slice_rows` rows on either side is therefore salted on both: each side is split into slices,
    and every pair of left and right slices gets its own salted key. Other keys are not replicated. The salted keys are
    distributed across `n_tasks` tasks, which defaults to the number of shuffle partitions.
    """
    n_tasks = n_tasks or _get_shuffle_partitions(left)
    hot_keys = _find_hot_keys(left, right, key, slice_rows)
    if not hot_keys.n_rows:
        return _shuffle_join(left, right, [key], n_tasks)

    def add_salt(df: DataFrame, side: str) -> DataFrame:
        return df.join(hot_keys.lookup("*"), key, "left").select(
            *df.columns, *_build_salt_columns(side, F.hash(*df.columns))
        )

    return _shuffle_join(
        add_salt(left, "left"), add_salt(right, "right"), [key, *_SALT_COLUMNS], n_tasks
    ).drop(*_SALT_COLUMNS)


def salted_join_with_duplicates(
    left: DataFrame,
    right: DataFrame,
    key: str,
    n_tasks: int | None = None,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Variant of `salted_join` for hot keys with duplicate rows, which hashing alone cannot spread across slices.

    Rows with hot keys are deduplicated and counted before the shuffle. Each count is split into buckets, which are
    assigned to slices round-robin and joined in place of the rows. Duplicates are restored only after the join, so each
    salted key yields about `slice_rows` squared rows regardless of duplication. Other keys use a regular join.
    """
    n_tasks, hot_keys = n_tasks or _get_shuffle_partitions(left), _find_hot_keys(
        left, right, key, slice_rows
    )
    if not hot_keys.n_rows:
        return _shuffle_join(left, right, [key], n_tasks)
    bucket_size = max(slice_rows // BUCKETS_PER_SLICE, 1)

    def bucket_and_salt(df: DataFrame, side: str) -> DataFrame:
        row_counts = (
            df.join(hot_keys.lookup("*"), key)
            .groupBy(*df.columns, *_SLICE_COUNT_COLUMNS)
            .agg(count("*").alias("_copies"))
        )
        buckets = row_counts.withColumn(
            "_lot", expr(f"explode(sequence(0, (_copies - 1) div {bucket_size}))")
        )
        n_copies = expr(
            f"least({bucket_size}, _copies - _lot * {bucket_size}) AS {side}_copies"
        )
        salt_columns = _build_salt_columns(side, F.hash(*df.columns) + col("_lot"))
        return buckets.repartition(n_tasks, *df.columns, "_lot").select(
            *df.columns, n_copies, *salt_columns
        )

    unsalted = _shuffle_join(
        *(df.join(hot_keys.lookup(key), key, "left_anti") for df in (left, right)),
        [key],
        n_tasks,
    )
    salted = _shuffle_join(
        bucket_and_salt(left, "left"),
        bucket_and_salt(right, "right"),
        [key, *_SALT_COLUMNS],
        n_tasks,
    )
    for side in _OPPOSITE_SIDE:
        salted = salted.withColumn(
            f"{side}_copy", expr(f"explode(sequence(1, {side}_copies))")
        )
    return unsalted.union(salted.select(*unsalted.columns))
