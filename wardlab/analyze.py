"""Run a predefined analysis on a directory of Parquet tables and write the result."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from wardlab.queries import (
    clustering,
    features,
    graph,
    mortality,
    phenotyping,
    signals,
    similarity,
)
from wardlab.sources.tables import store_table

ANALYSES = {
    name: function
    for module in (
        phenotyping,
        features,
        clustering,
        graph,
        similarity,
        mortality,
        signals,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith(("_", "read_"))
}


def run(
    spark: SparkSession, analysis: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run the named function from `wardlab.queries` and overwrite `<output_dir>/<analysis>` with the result.

    Additional artifacts, such as a model, are written to `<output_dir>/<analysis>_files`.
    """
    if analysis not in ANALYSES:
        raise ValueError(
            f"unknown analysis {analysis!r}; choose one of {', '.join(sorted(ANALYSES))}"
        )
    analysis_fn = ANALYSES[analysis]
    path = f"{output_dir}/{analysis}"
    kwargs = (
        {"output_dir": f"{path}_files"}
        if "output_dir" in inspect.signature(analysis_fn).parameters
        else {}
    )
    return store_table(analysis_fn(spark, data_dir, **kwargs), path)
