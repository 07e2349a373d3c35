"""File source and query runner shared by all streaming jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlab.sources.delimited import DIALECT_OPTIONS, STRICT_READ_OPTIONS
from wardlab.sources.tables import get_schema_ddl
from wardlab.sources.upsert_table import UpsertTable

# There is no watermark, so state grows with the number of keys and must be stored on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStreamSource:
    """Streams raw tables from `<folder>/<table_name>`, as Parquet or as CSV with a header matching the table's columns.

    Each micro-batch reads at most `max_files` files per table.
    """

    folder: str
    file_format: str = "parquet"
    max_files: int | None = None

    def stream(
        self, spark: SparkSession, table_name: str, schema: str | None = None
    ) -> DataFrame:
        options = (
            {**DIALECT_OPTIONS, **STRICT_READ_OPTIONS}
            if self.file_format == "csv"
            else {}
        )
        if self.max_files:
            options["maxFilesPerTrigger"] = self.max_files
        return spark.readStream.load(
            f"{self.folder}/{table_name}",
            self.file_format,
            schema or get_schema_ddl(table_name),
            **options,
        )


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries that checkpoint to `<output_dir>/progress` and resume from there.

    With a trigger `interval`, a query runs until stopped; otherwise the call blocks until all available data is
    processed. `state_partitions` defaults to the session's shuffle partitions. Adaptive query execution does not
    adjust it and it cannot change after the first run, so size it for the target cluster.
    """

    output_dir: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        """Start a query, applying `STATE_SETTINGS` to that query only. Explicit session settings take precedence."""
        settings = {
            key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _override_session_settings(spark, settings):
            query = (
                writer.option(
                    "checkpointLocation", f"{self.output_dir}/progress/{name}"
                )
                .trigger(**trigger)
                .start()
            )
        if not self.interval:
            query.awaitTermination()
        return query

    def upsert(
        self, aggregated_df: DataFrame, table: UpsertTable, name: str
    ) -> StreamingQuery:
        """Start a query that upserts the updated groups of a streaming aggregation after each micro-batch.

        The batch id is used as the table version, so a batch replayed after a restart overwrites its own output.
        """
        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            table.upsert
        )
        return self.start(aggregated_df.sparkSession, writer, name)

    def append(self, df: DataFrame, name: str) -> tuple[StreamingQuery, DataFrame]:
        """Append `df` exactly once to Parquet at `<output_dir>/<name>`. Return the query and a stream of its output."""
        spark = df.sparkSession
        path = f"{self.output_dir}/{name}"
        query = self.start(
            spark, df.writeStream.format("parquet").option("path", path), name
        )
        return query, spark.readStream.schema(df.schema).parquet(path)


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
