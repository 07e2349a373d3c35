"""Maintain each subject's latest diagnosis, lab and drug events. Events may arrive out of order."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlab.operators.graph import LINK_KEY, latest_links
from wardlab.sources.graph import clean_events
from wardlab.sources.upsert_table import UpsertTable
from wardlab.streaming.runner import FileStreamSource, StreamRunner


def table(spark: SparkSession, output_dir: str) -> UpsertTable:
    schema = "subject_id bigint, kind string, event_name string, event_date bigint, lab_value string, dx_sequence int"
    return UpsertTable(spark, f"{output_dir}/links", LINK_KEY, schema)


def start(
    spark: SparkSession, inbox: FileStreamSource, runner: StreamRunner
) -> list[StreamingQuery]:
    """Start streaming `graph_events`. The state holds the latest event per link; older events never overwrite it."""
    links_df = latest_links(clean_events(inbox.stream(spark, "graph_events")))
    return [runner.upsert(links_df, table(spark, runner.output_dir), "links")]
