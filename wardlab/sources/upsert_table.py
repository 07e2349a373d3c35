"""Merge-on-read upserts on plain Parquet, with a write cost that scales with the change rather than the table.

Each upsert writes its changed rows to a versioned directory, and a read returns the latest row per key. To limit read
amplification, every `fan_in` upserts are compacted into one directory, every `fan_in` of those are compacted again,
and so on, so a row is rewritten a logarithmic number of times. A version is visible only once Spark has marked it
complete, and rewriting a version overwrites its directory, so an interrupted writer can safely retry its last upsert.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wardlab.plans.parallel import create_literal_df, union_all
from wardlab.plans.storage import list_complete_versions, write_version


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer table at `path` with one row per `key`. Directories superseded by compaction may be expired."""

    spark: SparkSession
    path: str
    key: Sequence[str]
    schema: str
    fan_in: int = 32

    def _versions(self, subdir: str) -> list[int]:
        return list_complete_versions(self.spark, f"{self.path}/{subdir}")

    def _span(self, version: int) -> int:
        """Return the number of upserts, ending at `version`, to compact once it is written (1 means no compaction)."""
        span = 1
        while (version + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def next_version(self) -> int:
        return max(self._versions("changes") + self._versions("merged"), default=-1) + 1

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df`, which must have at most one row per key. Can be used as a `foreachBatch` callback."""
        write_version(df.write, f"{self.path}/changes", version)
        if (span := self._span(version)) > 1 and version not in self._versions(
            "merged"
        ):
            compacted_df = self._newest_rows(range(version + 1 - span, version + 1))
            write_version(compacted_df.write, f"{self.path}/merged", version)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding version `before`."""
        return self._newest_rows(
            range(self.next_version() if before is None else before)
        )

    def _newest_rows(self, versions: range) -> DataFrame:
        compacted_versions = set(self._versions("merged"))
        min_covered_version = versions.stop
        version_dfs = []
        for version in sorted(
            compacted_versions.union(self._versions("changes")), reverse=True
        ):
            if versions.start <= version < min_covered_version:
                subdir, span = (
                    ("merged", self._span(version))
                    if version in compacted_versions
                    else ("changes", 1)
                )
                version_dfs.append(
                    self.spark.read.schema(self.schema).parquet(
                        f"{self.path}/{subdir}/{version}"
                    )
                )
                min_covered_version = version + 1 - span
        *newer_dfs, base_df = version_dfs or [
            create_literal_df(self.spark, self.schema)
        ]
        if not newer_dfs:
            return base_df
        changes_df = union_all(
            df.withColumn("age", lit(age)) for age, df in enumerate(newer_dfs)
        )
        row_number = F.row_number().over(Window.partitionBy(*self.key).orderBy("age"))
        latest_df = (
            changes_df.withColumn("age", row_number)
            .filter("age = 1")
            .select(*base_df.columns)
        )
        join_condition = [
            base_df[name].eqNullSafe(changes_df[name]) for name in self.key
        ]
        return latest_df.unionByName(
            base_df.join(changes_df, join_condition, "left_anti")
        )
