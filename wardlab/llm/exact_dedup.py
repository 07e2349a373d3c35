"""Exact deduplication using an extendible hash index on shared storage.

The index has one entry per distinct content and one Parquet folder per bucket. Inserting a batch splits overfull
buckets and rewrites only the affected ones. Each task processes one key range and resolves hash collisions by
chaining entries and comparing their content bytes.
"""

import uuid
from collections.abc import Iterable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    conv,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    substring,
)

from wardlab.llm.blocks import (
    Batches,
    slice_by_size,
    releasing,
    text_slices,
    rebatch_by_group,
)
from wardlab.llm.documents import text_or_empty
from wardlab.llm.hash_directory import ROOT_BUCKET, HashDirectory
from wardlab.llm.storage import (
    WRITE_SETTINGS,
    commit_manifest,
    read_manifest,
    settings,
    get_shuffle_partitions,
    stage,
)
from wardlab.plans.parallel import create_literal_df
from wardlab.plans.storage import measure, new_folder_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
KEY_BITS = 60
BUCKET_BYTES = 64 << 20
COMBINE_BYTES = 8 << 20

# The directory is broadcast to tasks and takes 64 MB at this depth. Beyond it, buckets grow instead of splitting.
MAX_DEPTH = 24

_ENTRY_SCHEMA = (
    "key long, content binary, n_bytes long, text_sha256 string, group_size long, "
    "keep_length long, keep_id long, keep_batch int, keep_row long"
)
_ENTRY_OVERHEAD_BYTES = 100


def _normalize_content(text: Column) -> Column:
    return regexp_replace(text, WHITE_SPACE, "").cast("binary")


def _precedence_key(entry: dict[str, Any]) -> tuple:
    return (
        -entry["keep_length"],
        entry["keep_id"] is None,
        entry["keep_id"],
        entry["keep_batch"],
        entry["keep_row"],
    )


def _merge_duplicates(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Merge entries with identical content, summing their group sizes and keeping the highest-precedence row."""
    chains: dict[int, list[dict[str, Any]]] = {}
    for entry in entries.to_pylist():
        chain = chains.setdefault(entry["key"], [])
        existing = next(
            (
                candidate
                for candidate in chain
                if candidate["content"] == entry["content"]
            ),
            None,
        )
        if existing is None:
            chain.append(entry)
        else:
            existing.update(
                min(existing, entry, key=_precedence_key),
                group_size=existing["group_size"] + entry["group_size"],
            )
    return pa.RecordBatch.from_pylist(
        [merged for chain in chains.values() for merged in chain], entries.schema
    )


def _map_side_combine(batches: Batches) -> Batches:
    """Merge duplicates before the shuffle, so that a skewed group sends only one entry per block to its reducer."""
    return (
        _merge_duplicates(batch[rows])
        for batch in batches
        for rows in text_slices(batch["content"], COMBINE_BYTES)
    )


class ContentIndex:
    """An index of the distinct contents of all batches inserted into `folder`. Concurrent writers are not supported.

    `key_bits` is fixed by the first batch. Superseded files are retained for readers of earlier versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ):
        if not 1 <= key_bits <= KEY_BITS:
            raise ValueError(f"key_bits must lie between 1 and {KEY_BITS}")
        self.spark = spark
        self.folder = folder
        self.bucket_bytes = bucket_bytes
        empty_manifest = {
            "version": 0,
            "key_bits": key_bits,
            "buckets": {ROOT_BUCKET: {"n_bytes": 0}},
        }
        manifest = read_manifest(spark, folder) or empty_manifest
        self.version = manifest["version"]
        self.key_bits = manifest["key_bits"]
        self.buckets = {
            int(bucket): state for bucket, state in manifest["buckets"].items()
        }

    def entries(self, buckets: Iterable[int]) -> DataFrame:
        """Read the entries stored in the given buckets."""
        non_empty = [bucket for bucket in buckets if self.buckets[bucket]["n_bytes"]]
        paths = [
            f"{self.folder}/{self.buckets[bucket]['files']}/bucket={bucket}"
            for bucket in non_empty
        ]
        reader = self.spark.read.schema(_ENTRY_SCHEMA)
        return (
            reader.parquet(*paths)
            if paths
            else create_literal_df(self.spark, _ENTRY_SCHEMA)
        )

    def insert(self, docs: DataFrame) -> DataFrame:
        """Insert a batch and flag its duplicates against all rows inserted so far, as in `find_exact_duplicates`.

        The result also includes the input columns, packed into a `row` struct.
        """
        return self._insert(self._numbered(docs)).drop("number")

    def admit(self, docs: DataFrame) -> DataFrame:
        """Insert a batch and return the rows that `insert` keeps, without shuffling them if few rows are dropped."""
        rows = self._numbered(docs)
        duplicates = measure(self._insert(rows).filter("NOT kept").select("number"))
        return rows.join(duplicates.lookup("number"), "number", "left_anti").select(
            "row.*"
        )

    def _insert(self, rows: DataFrame) -> DataFrame:
        new_entries = rows.select(
            "key",
            _normalize_content(coalesce(col("row.text").cast("string"), lit(""))).alias(
                "content"
            ),
            "n_bytes",
            "text_sha256",
            lit(1).cast("long").alias("group_size"),
            col("length").alias("keep_length"),
            col("doc_id").alias("keep_id"),
            lit(self.version + 1).alias("keep_batch"),
            col("number").alias("keep_row"),
        )
        directory = HashDirectory(self.buckets)
        new_slot_sizes = self._loads(new_entries, directory.depth)
        affected_buckets = np.unique(directory.slots[new_slot_sizes > 0]).tolist()
        existing = self.entries(affected_buckets)
        bucket_sizes = self._split(
            directory,
            affected_buckets,
            new_entries.unionByName(existing),
            int(new_slot_sizes.sum()),
        )
        combined = new_entries.mapInArrow(
            releasing(_map_side_combine), _ENTRY_SCHEMA
        ).unionByName(existing)
        self._commit(
            affected_buckets,
            bucket_sizes,
            self._write(combined, directory, len(bucket_sizes)),
        )

        is_kept = (col("keep_batch") == self.version) & (
            col("keep_row") == col("number")
        )
        return rows.join(self.entries(bucket_sizes), "text_sha256").select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "text_sha256",
            "row",
            "number",
        )

    def _numbered(self, docs: DataFrame) -> DataFrame:
        """Add hash keys and unique row ids to distinguish identical rows. Staging the result keeps the ids stable."""
        normalized = docs.select(
            struct("*").alias("row"),
            col("doc_id").cast("long").alias("doc_id"),
            char_length(text_or_empty()).cast("long").alias("length"),
            _normalize_content(text_or_empty()).alias("content"),
        )
        hashed = normalized.withColumns(
            {
                "text_sha256": sha2("content", 256),
                "n_bytes": octet_length("content").cast("long") + _ENTRY_OVERHEAD_BYTES,
                "number": monotonically_increasing_id(),
            }
        )
        leading_bits = conv(substring("text_sha256", 1, KEY_BITS // 4), 16, 10).cast(
            "long"
        )
        keyed = hashed.drop("content").withColumn(
            "key", shiftright(leading_bits, KEY_BITS - self.key_bits)
        )
        return stage(keyed, "content-batch")

    def _loads(self, entries: DataFrame, depth: int) -> np.ndarray:
        """Return the total size in bytes for each `depth`-bit key prefix."""
        slot = shiftright("key", self.key_bits - depth).alias("slot")
        sums = entries.groupBy(slot).agg(F.sum("n_bytes").alias("n_bytes")).toArrow()
        slot_sizes = np.zeros(1 << depth, np.int64)
        slot_sizes[sums["slot"].to_numpy()] = sums["n_bytes"].to_numpy()
        return slot_sizes

    def _split(
        self,
        directory: HashDirectory,
        buckets: list[int],
        entries: DataFrame,
        new_bytes: int,
    ) -> dict[int, int]:
        """Split the given buckets if overfull, at most two bits deeper than a uniform distribution would require."""
        total_bytes = new_bytes + sum(
            state["n_bytes"] for state in self.buckets.values()
        )
        depth = min(
            (total_bytes // self.bucket_bytes).bit_length() + 2,
            self.key_bits,
            MAX_DEPTH,
        )
        slot_sizes = self._loads(
            entries.select("key", "n_bytes").distinct(), max(depth, directory.depth)
        )
        return directory.split_overfull(buckets, slot_sizes, self.bucket_bytes)

    def _write(
        self, entries: DataFrame, directory: HashDirectory, n_buckets: int
    ) -> str:
        """Partition entries by key range, merge duplicates and write new bucket files. Return their subfolder."""
        slots_bc = self.spark.sparkContext.broadcast(directory.slots)
        shift = self.key_bits - directory.depth

        def merge_partition(batches: Batches) -> Batches:
            for batch, offsets in rebatch_by_group(batches, "key"):
                chain_bytes = np.add.reduceat(
                    np.asarray(batch["n_bytes"]), offsets[:-1]
                )
                for chains in slice_by_size(chain_bytes, COMBINE_BYTES):
                    merged = _merge_duplicates(
                        batch[offsets[chains.start] : offsets[chains.stop]]
                    )
                    yield merged.append_column(
                        "bucket",
                        pa.array(slots_bc.value[np.asarray(merged["key"]) >> shift]),
                    )

        n_partitions = max(n_buckets, get_shuffle_partitions(self.spark))
        partition_id = least(
            (col("key") / 2.0**self.key_bits * n_partitions).cast("int"),
            lit(n_partitions - 1),
        )
        partitioned = entries.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("key")
        merged = partitioned.mapInArrow(
            releasing(merge_partition), f"{_ENTRY_SCHEMA}, bucket int"
        )
        subfolder = f"buckets-{uuid.uuid4().hex}"
        with settings(self.spark, WRITE_SETTINGS):
            merged.write.partitionBy("bucket").parquet(f"{self.folder}/{subfolder}")
        return subfolder

    def _commit(
        self, replaced_buckets: list[int], bucket_sizes: dict[int, int], subfolder: str
    ) -> None:
        buckets = {
            bucket: self.buckets[bucket]
            for bucket in self.buckets.keys() - replaced_buckets
        }
        buckets |= {
            bucket: {"n_bytes": size, "files": subfolder}
            for bucket, size in bucket_sizes.items()
        }
        manifest = {
            "version": self.version + 1,
            "key_bits": self.key_bits,
            "buckets": buckets,
        }
        commit_manifest(self.spark, self.folder, self.version + 1, manifest)
        self.version, self.buckets = self.version + 1, buckets


def _create_index(spark: SparkSession) -> ContentIndex:
    return ContentIndex(spark, new_folder_path(spark, "content-index"))


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows whose texts are identical after removing all ASCII whitespace.

    Exactly one row is kept per group: the one with the most code points in its original text. Ties are broken by
    smallest `doc_id` (nulls last), then by input order. Null text is treated as empty, and all empty and
    whitespace-only texts form one group.

    Returns one row per input row: `doc_id`, `keep_id` (the id of the kept row), `group_size`, `kept` and
    `text_sha256`, the digest of the text without whitespace.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    return (
        _create_index(docs.sparkSession)
        .insert(docs.select("doc_id", "text"))
        .drop("row")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, preserving all input columns."""
    return _create_index(docs.sparkSession).admit(docs)
