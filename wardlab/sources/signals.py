"""Read and clean EEG recordings: one-second segments of 178 samples, each belonging to one of five classes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
)

from wardlab.functions.text import with_pushdown_barrier
from wardlab.plans.ordering import with_row_number
from wardlab.plans.parallel import run_concurrently, union_all
from wardlab.sources.delimited import group_files_by_header, select_and_cast, read_csv
from wardlab.sources.tables import COLUMNS, SAMPLE_COLUMNS, SPLITS

# Class names in label order. The source column `y` is 1-based, while `label` is 0-based.
CLASS_NAMES = ("Seizure", "TumorArea", "HealthyArea", "EyesClosed", "EyesOpen")


def signal_file_path(folder: str, split: str) -> str:
    return f"{folder}/seizure_{split}.csv"


def _read_with_segment_ids(
    spark: SparkSession, path: str | list[str], id_step: int = 1, first_id: int = 0
) -> DataFrame:
    """Read CSV rows, generating increasing `segment_id` values in file order if the column is missing."""
    raw_df = read_csv(spark, path)
    if "segment_id" in map(str.lower, raw_df.columns):
        return raw_df
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    numbered_df = with_row_number(
        raw_df.withColumn("place", sort_key), ["place"], "line"
    ).rows
    return numbered_df.withColumn("segment_id", col("line") * id_step + first_id)


def read_signal_files(
    spark: SparkSession, folder: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read each split's CSV file (`X1` to `X178` and `y`, in any order) into the `eeg_segments` schema.

    If a file has no `segment_id` column, IDs are generated in file order and are unique across splits.
    """

    def read_split(split: str) -> DataFrame:
        raw_df = _read_with_segment_ids(
            spark, signal_file_path(folder, split), len(SPLITS), SPLITS.index(split)
        )
        return select_and_cast(
            raw_df.withColumn("split_name", lit(split)), COLUMNS["eeg_segments"]
        )

    return union_all(
        run_concurrently(spark, *(partial(read_split, split) for split in splits))
    )


def read_unlabelled_signals(spark: SparkSession, path: str) -> DataFrame:
    """Read `segment_id` and the sample columns from a CSV file or folder. Column order may differ between files."""
    column_types = {
        name: COLUMNS["eeg_segments"][name] for name in ("segment_id", *SAMPLE_COLUMNS)
    }
    file_groups = group_files_by_header(spark, path)
    raw_dfs = (
        _read_with_segment_ids(spark, files, len(file_groups), index)
        for index, files in enumerate(file_groups)
    )
    return union_all(select_and_cast(df, column_types) for df in raw_dfs)


def clean_signals(eeg_segments: DataFrame) -> DataFrame:
    """Return `segment_id`, `split_name`, `samples` and `label` (null if unknown) where all samples are finite."""
    segments = eeg_segments.selectExpr(
        "segment_id",
        "split_name",
        f"array({', '.join(SAMPLE_COLUMNS)}) AS samples",
        f"CASE WHEN y BETWEEN 1 AND {len(CLASS_NAMES)} THEN y - 1 END AS label",
    )
    # NaN sorts above infinity, and `array_contains` is null rather than false if a sample is null.
    all_finite = "array_max(samples) < float('inf') AND NOT array_contains(samples, float('-inf'))"
    # Block predicate pushdown: filtering on all 178 columns would make Catalyst's constraint inference exponential.
    return segments.withColumn("samples", with_pushdown_barrier(col("samples"))).filter(
        all_finite
    )


def with_layouts(signals: DataFrame) -> DataFrame:
    """Add the samples in the MLP (`flat`), CNN (`channel_first`) and RNN (`channel_last`) input layouts."""
    return signals.withColumns(
        {
            "flat": col("samples"),
            "channel_first": array("samples"),
            "channel_last": transform("samples", lambda sample: array(sample)),
        }
    )
