"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get 64-bit fingerprints differing in few bits.

The search scans the texts once and never shuffles them. Documents are grouped by fingerprint first, so any number of
documents with the same fingerprint costs as much to search as a single one.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from xxhash import xxh64_intdigest

from wardlab.llm.blocks import make_text_udf
from wardlab.llm.components import connected_components
from wardlab.llm.documents import document_key, pack_keyed_rows, text_or_empty
from wardlab.llm.hamming_join import MAX_DISTANCE, N_BITS, SEGMENT_BITS, hamming_pairs
from wardlab.llm.storage import stage, stage_with_metric
from wardlab.llm.word_grams import iter_word_chunks, utf8_texts
from wardlab.plans.parallel import choose_task_count
from wardlab.plans.storage import measure

SHINGLE_WORDS = 3
HASH_SEED = 42

# The search replicates each fingerprint to dozens of grid cells, so this is far lower than input size would suggest.
FINGERPRINTS_PER_TASK = 100_000


def _count_bit_votes(shingles: list[bytes]) -> np.ndarray:
    """Return the count of ones minus zeros at each bit position of the shingle hashes, least significant bit first."""
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, N_BITS)
    return 2 * bits.sum(axis=0, dtype=np.int32) - len(shingles)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the fingerprint as a signed long. A bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle counts. A text with
    fewer than `shingle_words` words forms a single shingle. Null and blank texts have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        votes = np.zeros((len(texts), N_BITS), np.int64)
        for doc_votes, doc_text in zip(votes, utf8_texts(texts)):
            first_words = []
            for chunk in iter_word_chunks(doc_text.lower(), shingle_words):
                doc_votes += _count_bit_votes(chunk.grams(shingle_words))
                first_words += chunk.words[: shingle_words - len(first_words)]
            if 0 < len(first_words) < shingle_words:
                doc_votes += _count_bit_votes([b" ".join(first_words)])
        return pa.array(np.packbits(votes > 0, bitorder="little").view("<i8"))

    return make_text_udf(compute_fingerprints, "long")(text)


def _group_ids(fingerprints: DataFrame, edges: DataFrame, n_edges: int) -> DataFrame:
    """Return `component_id` and `group_size` for each `fingerprint` that has an edge or is shared by multiple rows."""
    roots = connected_components(edges, n_edges).withColumnRenamed(
        "node", "fingerprint"
    )
    nodes = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("n_rows").alias("group_size")
    )
    labelled = nodes.join(measure(groups.filter("group_size > 1")).lookup("*"), "root")
    return labelled.select("fingerprint", "component_id", "group_size")


def _with_groups(df: DataFrame, max_distance: int, segment_bits: int) -> DataFrame:
    """Add `component_id`, `group_size` and `kept` to a staged DataFrame with `doc_id` and `fingerprint` columns."""
    n_tasks = choose_task_count(
        df.sparkSession, df.count(), FINGERPRINTS_PER_TASK // 50, FINGERPRINTS_PER_TASK
    )
    deduplicated = df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
    )
    fingerprints = measure(deduplicated.repartition(n_tasks, "fingerprint")).rows
    edges = hamming_pairs(fingerprints, max_distance, segment_bits).selectExpr(
        "high AS node", "low AS root"
    )
    groups = measure(
        _group_ids(
            fingerprints, *stage_with_metric(edges, "fingerprint-links", count("*"))
        )
    )
    component_id = coalesce("component_id", "doc_id")
    return df.join(groups.lookup("*"), "fingerprint", "left").select(
        *df.columns,
        component_id.alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def find_simhash_copies(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `fingerprint`, `component_id`, `group_size` and `kept` for each row.

    Fingerprints within Hamming distance `max_distance` share an edge, and each connected component forms a group.
    Its id is its minimum `doc_id`, and rows with that id are kept. `segment_bits` affects only performance.

    Null and blank texts have fingerprint 0 and are matched like any other. Long texts are processed in chunks, never
    truncated. A bit that is set in exactly half of the hashes is 0. Duplicate rows each produce an output row and count
    towards `group_size`. Sharing a `doc_id` does not connect rows. `component_id` is null only if all ids in the group
    are null. Other columns are ignored, and empty input gives empty output.
    """
    df = stage(
        docs.select(
            "doc_id", simhash(text_or_empty(), shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    return _with_groups(df, max_distance, segment_bits)


def drop_simhash_copies(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return the rows `find_simhash_copies` keeps, with all columns. Identical rows are kept or dropped together."""
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    df = stage(
        docs.select("doc_id", document_key().alias("doc_key"), fingerprint),
        "fingerprints",
    )
    drop_keys = measure(
        _with_groups(df, max_distance, segment_bits)
        .filter("NOT kept")
        .select("doc_key")
        .distinct()
    )
    return (
        pack_keyed_rows(docs)
        .join(drop_keys.lookup("doc_key"), "doc_key", "left_anti")
        .select("row.*")
    )
