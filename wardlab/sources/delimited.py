"""Read and write delimited text files, preserving field values exactly."""

import csv
import re
from collections.abc import Iterable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, collect_list, from_csv, inline, min_by

from wardlab.plans.parallel import run_concurrently

# Use RFC 4180 quoting (backslashes are literal) and do not trim whitespace.
DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With column pruning on, a row with the wrong field count would be dropped or kept depending on the columns selected.
STRICT_READ_OPTIONS = {
    "header": True,
    "mode": "DROPMALFORMED",
    "columnPruning": False,
    "enforceSchema": False,
}

# Spark's default format truncates timestamps to milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _read_header(spark: SparkSession, path: str | list[str]) -> list[str]:
    header_row = spark.read.text(path).filter("trim(value) <> ''").first()
    if header_row is None:
        raise ValueError(f"{path} has no header line")
    return next(csv.reader([header_row.value]))


def group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """List files under `path` recursively and group them by header. Only the first block of each file is read."""
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    headers = (
        lines.filter("_metadata.file_block_start = 0 AND trim(value) <> ''")
        .selectExpr(
            "_metadata.file_path",
            "xxhash64(value) AS line",
            "monotonically_increasing_id() AS place",
        )
        .groupBy("file_path")
        .agg(min_by("line", "place").alias("header"))
    )
    groups = (
        headers.groupBy("header")
        .agg(collect_list("file_path").alias("files"))
        .collect()
    )
    if not groups:
        raise ValueError(f"{path} has no header line")
    return sorted(sorted(map(unquote, group.files)) for group in groups)


def read_csv(
    spark: SparkSession, path: str | list[str], header: Sequence[str] | None = None
) -> DataFrame:
    """Read a CSV file with a header, or a folder or list of such files, as string columns.

    Rows with too few or too many fields are dropped, and empty fields are null. `header` specifies the column names;
    by default they are taken from the first line. The read fails if a file's header does not match.
    """
    schema = ", ".join(
        f"{_quote_identifier(name)} string"
        for name in header or _read_header(spark, path)
    )
    return (
        spark.read.schema(schema)
        .options(**DIALECT_OPTIONS, **STRICT_READ_OPTIONS)
        .csv(path)
    )


def select_and_cast(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Select and cast columns by name, ignoring their case and order in `df`. Failed casts return null."""
    source_columns = {name.lower(): name for name in df.columns}
    if missing := [name for name in column_types if name not in source_columns]:
        raise ValueError(f"the header lacks the columns {missing}")
    return df.selectExpr(
        *(
            f"try_cast({_quote_identifier(source_columns[name])} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
    )


def table_name_of(path: str) -> str:
    """Return the path's trailing letters, digits and underscores, ignoring a `.csv` suffix, or the path if none."""
    match = re.search(r"\w+\Z", path.removesuffix(".csv"), re.ASCII)
    return match.group() if match else path


def register_csv(
    spark: SparkSession,
    path: str,
    name: str | None = None,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Load `path` with `read_csv` and register it as a temporary view, named after the path by default."""
    df = read_csv(spark, path, header)
    df.createOrReplaceTempView(_quote_identifier(name or table_name_of(path)))
    return df


def register_csv_files(
    spark: SparkSession, paths: Iterable[str]
) -> dict[str, DataFrame]:
    """Register each path as a view named after it, and return the tables by name."""
    paths = list(paths)
    tables = run_concurrently(
        spark, *(partial(register_csv, spark, path) for path in paths)
    )
    return dict(zip(map(table_name_of, paths), tables))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files with headers, overwriting any existing output."""
    df.write.mode("overwrite").options(
        **DIALECT_OPTIONS, header=True, timestampNTZFormat=TIMESTAMP_FORMAT
    ).csv(path)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write a folder of TSV files without headers, overwriting any existing output."""
    df.write.mode("overwrite").options(**DIALECT_OPTIONS, sep="\t").csv(path)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of `write_tsv`, failing on malformed rows."""
    # Use `from_csv` because the CSV file reader skips lines whose fields are all blank.
    fields = from_csv(
        "value", schema, {**DIALECT_OPTIONS, "sep": "\t", "mode": "FAILFAST"}
    )
    return spark.read.text(path).select(inline(array(fields)))
