"""Pipeline from raw documents to training tokens: language filtering, deduplication, decontamination and encoding.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Filter stages preserve
all input columns, regardless of their names. Empty input yields empty output, and null text is treated as empty.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlab.llm import bpe
from wardlab.llm.decontamination import drop_contaminated
from wardlab.llm.documents import read_benchmark, read_documents
from wardlab.llm.exact_dedup import drop_exact_duplicates
from wardlab.llm.jaccard_join import drop_near_duplicates
from wardlab.llm.language_id import drop_unidentified, fit_language_model
from wardlab.llm.queries import ENCODING_TOKENIZER
from wardlab.llm.storage import stage
from wardlab.llm.tokenizer import TokenizerFile
from wardlab.plans.parallel import repartition_small_scan


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, using a model fitted on rows with a non-null `lang`.

    Ties between languages are ambiguous. Text is never truncated, and duplicate rows are all kept or all dropped.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by lowest id (nulls last).

    Text is never truncated, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id (nulls last) in each component connected by word 5-gram Jaccard similarity of at least 0.8.

    Text is never truncated, and at most one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Text is never truncated, and duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, token count, and digests of the ids and the decoded text.

    Text is never truncated, and every input row produces one output row, including duplicates.
    """
    return bpe.round_trip(docs, TokenizerFile.read(ENCODING_TOKENIZER))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage and reading it back."""
    docs = read_documents(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(
            transform(spark, repartition_small_scan(docs, "doc_id"), sf_dir), name
        )
    return docs
