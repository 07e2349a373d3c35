"""Streaming k-means: incrementally update cluster centres from a stream of patient feature vectors."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlab.operators.kmeans import CENTERS_SCHEMA, StreamingCenters
from wardlab.sources.upsert_table import UpsertTable
from wardlab.streaming.runner import FileStreamSource, StreamRunner

POINTS_SCHEMA = "patient_id string, point array<double>"


def table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/centers", ["cluster_id"], CENTERS_SCHEMA)


def load_centers(
    spark: SparkSession, output_dir: str, before: int | None = None
) -> StreamingCenters | None:
    """Load the latest centres, or those preceding batch `before`. Return None if there are none yet."""
    rows = sorted(
        table(spark, output_dir).read(before).collect(), key=lambda row: row.cluster_id
    )
    if not rows:
        return None
    return StreamingCenters(
        np.array([row.center for row in rows]), np.array([row.weight for row in rows])
    )


def start(
    spark: SparkSession,
    inbox: FileStreamSource,
    runner: StreamRunner,
    initial: StreamingCenters,
    decay: float = 1.0,
    time_unit: str = "points",
) -> list[StreamingQuery]:
    """Start streaming `points`. Each batch starts from the previous batch's centres, so replays are idempotent."""
    starting_centers_by_batch = {0: initial}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        centers = starting_centers_by_batch.pop(batch_id, None) or load_centers(
            spark, runner.output_dir, batch_id
        )
        centers = centers.update(batch_df, decay, time_unit)
        table(spark, runner.output_dir).upsert(
            centers.table(spark).coalesce(1), batch_id
        )
        starting_centers_by_batch[batch_id + 1] = centers

    writer = inbox.stream(spark, "points", POINTS_SCHEMA).writeStream.foreachBatch(
        process_batch
    )
    return [runner.start(spark, writer, "centers")]
