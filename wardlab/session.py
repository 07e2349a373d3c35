"""SparkSession setup for the CLI. Library functions use the session provided by the caller."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoint files once the DataFrame that reads them is garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let iterative jobs and restarted streams reuse generated code instead of recompiling it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Master, memory and `spark.checkpoint.dir` are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
