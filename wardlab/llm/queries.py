"""Report queries over the Parquet tables `documents`, `benchmark` and `embeddings`. Output texts are hashed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from wardlab.llm import bpe
from wardlab.llm.centroids import cluster_embeddings
from wardlab.llm.decontamination import find_contamination
from wardlab.llm.documents import read_benchmark, read_documents, read_embeddings
from wardlab.llm.exact_dedup import find_exact_duplicates
from wardlab.llm.importance import fit_importance, rank_by_importance
from wardlab.llm.jaccard_join import find_near_duplicates
from wardlab.llm.language_id import fit_language_model, flag_unknown_languages
from wardlab.llm.license_scan import scan_licenses
from wardlab.llm.line_dedup import remove_repeated_lines
from wardlab.llm.secret_scan import PATTERNS, TAGGED, fit_tagger_to_corpus, scan_secrets
from wardlab.llm.simhash import find_simhash_copies
from wardlab.llm.suffix_dedup import remove_repeated_passages
from wardlab.llm.token_counts import TokenCountCache
from wardlab.llm.tokenizer import TokenizerFile
from wardlab.plans.storage import new_folder_path

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
N_FOLDS = 5


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen passages of at least 100 bytes."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and flagged as `held_out`.

    Documents with a null id belong to no fold, so they are neither held out nor used for training.
    """
    docs = read_documents(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    model = fit_language_model(docs.filter(fold != 0))
    return flag_unknown_languages(docs, model).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        "lang_pred",
        "score",
        "ambiguous",
        "familiarity",
        "foreign",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), TokenizerFile.read(ENCODING_TOKENIZER)
    ).drop("packed_ids")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, at word 5-gram Jaccard similarity >= 0.8."""
    return find_near_duplicates(read_documents(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    Reuse `cache_dir` across runs to tokenize only new texts. If omitted, the run starts with an empty cache.
    """
    cache_path = cache_dir or new_folder_path(spark, "token-count-cache")
    cache = TokenCountCache(spark, cache_path, TokenizerFile.read(COUNTING_TOKENIZER))
    counts = cache.count_tokens(read_documents(spark, data_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, with counts and a digest of the regex matches."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_documents(spark, data_dir)
    return scan_secrets(docs, fit_tagger_to_corpus(docs), whole_matches=True).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != TAGGED)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license phrase matches, labels from all templates, and highest match coverage."""
    phrases = F.filter("findings", lambda finding: finding["is_phrase"])
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases["start"]).alias("first_word"),
        array_max(phrases["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(phrases["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        zeroifnull(array_max("findings.coverage")).alias("score"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen three-line windows."""
    return remove_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("text", 256).alias("kept_sha256"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and the benchmark items matched."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over word 3-grams and its group, linking fingerprints at Hamming distance <= 2."""
    groups = find_simhash_copies(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, and its rank if it is in the 25% sample."""
    docs = read_documents(spark, data_dir)
    ranked = rank_by_importance(
        docs, fit_importance(docs, read_benchmark(spark, data_dir))
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def centroid_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's k-means cluster (k=8), squared distance, inertia metrics and centroid digest."""
    clustering = cluster_embeddings(read_embeddings(spark, data_dir))
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
        "centroid_sha256"
    )
    inertia = lit(clustering.inertia).cast("long").alias("inertia")
    clusters = broadcast(
        clustering.clusters.select("cluster", "cluster_inertia", inertia, digest)
    )
    return clustering.assignments.join(clusters, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
