"""Read documents and build keys that identify them even when their ids are null or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, xxhash64

from wardlab.llm.storage import stage
from wardlab.plans.parallel import repartition_small_scan

MAX_DOC_ID = 2**63 - 1
COMPACT_KEY = ["id", "variant"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def id_sort_key() -> Column:
    """Return `doc_id` as a nulls-last sort key."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def document_key() -> Column:
    """Return the composite key used to identify and sort documents.

    Rows with the same id and text share a key. Different texts with the same id are ordered by hash.
    """
    return struct(
        id_sort_key().alias("id"),
        xxhash64(col("doc_id").cast("long"), text_or_empty()).alias("hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `doc_key` and a non-null `text`."""
    return docs.select(
        "doc_id", document_key().alias("doc_key"), text_or_empty().alias("text")
    )


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_key` and pack all input columns into a `row` struct to avoid name collisions."""
    return docs.select(document_key().alias("doc_key"), struct("*").alias("row"))


def select_compact_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the same columns as `select_keyed_texts`, with `id` and `variant` in place of `doc_key`.

    Intended for steps that replicate the key across many rows. `variant` is the key's hash for duplicate ids and 0
    otherwise, so it compresses well.
    """
    duplicate_ids = stage(
        docs.groupBy(id_sort_key().alias("id")).count().filter("count > 1"),
        "shared-ids",
    )
    variant = when(isnull("count"), 0).otherwise(col("doc_key.hash")).alias("variant")
    texts = select_keyed_texts(docs).withColumn("id", col("doc_key.id"))
    return texts.join(duplicate_ids, "id", "left").select(
        "doc_id", "id", variant, "text"
    )
