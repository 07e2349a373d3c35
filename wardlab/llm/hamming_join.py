"""Find all pairs of 64-bit fingerprints within a Hamming distance, using per-segment popcounts.

Each fingerprint is split into segments whose popcounts form a point on an integer grid. Flipping a bit moves that
point by one step, so the Manhattan distance between two points is a lower bound on the Hamming distance.
To generate candidates, each point is replicated to all cells within half the maximum distance (rounded up), and the
result is self-joined on the cell. Candidate pairs are then verified with the exact Hamming distance.

Shorter segments increase replication but produce far fewer false positives. At distance 2:

| bits per segment | cells per fingerprint | probability that two unrelated fingerprints are candidates |
| --- | --- | --- |
| 8 | 17 | 2.5e-4 |
| 4 | 31 | 3.4e-7 |
| 2 | 49 | 2.2e-11 |

With 2-bit segments, there are fewer false positives than fingerprints for up to about 90 billion fingerprints.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wardlab.llm.storage import stage
from wardlab.plans.joins import SLICE_ROWS, salted_join
from wardlab.plans.storage import measure

N_BITS = 64
MAX_DISTANCE = 2
SEGMENT_BITS = 2


def grid_point(fingerprint_col: str, segment_bits: int) -> Column:
    """Pack the popcounts of all segments into one long, each at its segment's bit offset."""
    mask = (1 << segment_bits) - 1
    popcount_exprs = (
        f"shiftleft(bigint(bit_count(shiftright({fingerprint_col}, {shift}) & {mask}L)), {shift})"
        for shift in range(0, N_BITS, segment_bits)
    )
    return expr(" | ".join(popcount_exprs))


def _expand_to_adjacent_cells(cells: DataFrame, segment_bits: int) -> DataFrame:
    """Keep each row and replicate it to every adjacent `cell`, incrementing `steps` on the replicas."""
    moves = [
        (0, 0),
        *(
            (shift, delta)
            for shift in range(0, N_BITS, segment_bits)
            for delta in (-1, 1)
        ),
    ]
    return (
        cells.selectExpr(
            "*",
            f"inline(array({', '.join(f'struct{move}' for move in moves)})) AS (shift, change)",
        )
        .withColumn(
            "n_set", expr(f"shiftright(cell, shift) & {(1 << segment_bits) - 1}L")
        )
        .filter(f"n_set + change BETWEEN 0 AND {segment_bits}")
        .selectExpr(
            "fingerprint",
            "cell ^ shiftleft(n_set ^ (n_set + change), shift) AS cell",
            "steps + abs(change) AS steps",
        )
    )


def manhattan_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = SEGMENT_BITS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return pairs `low` < `high` whose grid points are within `max_distance`, once per cell on which they match.

    `fingerprints` must be a materialized table of distinct, non-null `fingerprint` values. Nearly all cells contain a
    single row and are filtered out before the join. Cells with more than `slice_rows` rows are salted across tasks.
    """
    if max_distance < 0 or segment_bits not in (2, 4, 8, 16, 32):
        raise ValueError(
            "the distance must not be negative, and a segment must have 2, 4, 8, 16 or 32 bits"
        )
    cells = fingerprints.select(
        "fingerprint",
        grid_point("fingerprint", segment_bits).alias("cell"),
        lit(0).alias("steps"),
    )
    for n_steps in range((max_distance + 1) // 2):
        cells = _expand_to_adjacent_cells(cells, segment_bits)
        if n_steps:
            cells = cells.groupBy("fingerprint", "cell").agg(
                F.min("steps").alias("steps")
            )
    shared_cells = measure(
        cells.groupBy("cell").count().filter("count > 1").select("cell")
    )
    candidate_rows = stage(
        cells.join(shared_cells.lookup("cell"), "cell", "left_semi"), "shared-cells"
    )
    low, high = (
        candidate_rows.selectExpr(
            "cell", f"fingerprint AS {side}", f"steps AS {side}_steps"
        )
        for side in ("low", "high")
    )
    pairs = salted_join(low, high, "cell", slice_rows=slice_rows)
    return pairs.filter(
        f"low < high AND low_steps + high_steps <= {max_distance}"
    ).select("low", "high")


def hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return exactly the pairs `low` < `high` that differ in at most `max_distance` bits, with their `distance`.

    See `manhattan_pairs` for input requirements. At distance 2, a fingerprint has at most 2,080 matches in any corpus.
    """
    candidates = manhattan_pairs(fingerprints, max_distance, segment_bits, slice_rows)
    with_distance = candidates.withColumn("distance", expr("bit_count(low ^ high)"))
    return with_distance.filter(col("distance") <= max_distance).distinct()
