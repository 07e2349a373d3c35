"""Exact substring deduplication with log-structured suffix arrays (the logarithmic method of Bentley and Saxe, 1980).

Each batch of documents becomes a level: its texts and a sparse suffix array sorted by prefix. The new level is
merge-scanned with the older ones. Suffixes with equal prefixes (*ties*) are then verified at the full match length,
which makes the result exact. Finally, levels with the same batch count are compacted, like carries in a binary counter.
`n` batches therefore occupy at most `log2(n) + 1` levels, which also bounds how often an entry is rewritten.

All levels are bucketed into the same shards, so neither scanning nor compaction shuffles them.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    collect_list,
    count,
    explode,
    first,
    isnotnull,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.types import StructType

from wardlab.llm.documents import select_compact_keyed_texts, id_sort_key
from wardlab.llm.storage import (
    WRITE_SETTINGS,
    commit_manifest,
    read_manifest,
    settings,
    get_shuffle_partitions,
    stage,
)
from wardlab.llm.suffix_arrays import (
    DOCUMENT_KEY,
    PIECE_SCHEMA,
    REPEAT_SCHEMA,
    RESULT_SCHEMA,
    SUFFIX_SCHEMA,
    TEXT_SCHEMA,
    SuffixSampling,
    remove_repeats,
)
from wardlab.llm.suffix_pages import PAGE_SCHEMA, as_pages, merge_arrays, scan_arrays
from wardlab.plans.parallel import union_all
from wardlab.plans.storage import new_folder_path

MIN_LENGTH = 100
SEED_LENGTH = 24

# Skew threshold: a seed with more occurrences has its windows spread across tasks. This does not affect the result.
CROWD_SIZE = 4096

# Force bucketed scans, and use small reader batches because each row holds a whole text or page.
_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


@dataclass(frozen=True)
class _BucketedTableSpec:
    """Definition of one of a level's two tables, bucketed and sorted by `key`."""

    name: str
    schema: StructType
    key: tuple[str, ...]


_TEXTS = _BucketedTableSpec("texts", TEXT_SCHEMA, (*DOCUMENT_KEY,))
_SUFFIXES = _BucketedTableSpec("suffix_pages", PAGE_SCHEMA, ("prefix",))


@dataclass(frozen=True)
class Level:
    """An index level of `n_batches` consecutive batches, stored in the subfolder `name`."""

    name: str
    first_batch: int
    n_batches: int

    @classmethod
    def new(cls, first_batch: int, n_batches: int) -> "Level":
        return cls(f"level_{uuid.uuid4().hex}", first_batch, n_batches)


class SuffixIndex:
    """Incremental suffix index stored in `folder`. Supports one writer at a time and works best with equal batch sizes.

    The first batch fixes the lengths and `n_shards`, which should be sized for the whole corpus and defaults to the
    number of shuffle partitions. Superseded levels are retained for existing readers; `levels` lists the active ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = MIN_LENGTH,
        seed_length: int = SEED_LENGTH,
        n_shards: int | None = None,
    ):
        manifest = read_manifest(spark, folder) or {
            "sampling": {"min_length": min_length, "seed_length": seed_length},
            "n_shards": n_shards or get_shuffle_partitions(spark),
            "levels": [],
        }
        self.spark = spark
        self.folder = folder
        self.n_shards = manifest["n_shards"]
        self.sampling = SuffixSampling(**manifest["sampling"])
        self.levels = [Level(**level) for level in manifest["levels"]]

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return it deduplicated as in `remove_repeated_passages`. Earlier batches take priority."""
        batch_id = sum(level.n_batches for level in self.levels)
        new_level = Level.new(batch_id, 1)
        levels = [*self.levels, new_level]
        with self._catalogued() as tables:
            tables.write(
                new_level,
                _TEXTS,
                self._sharded(_distinct_documents(docs, batch_id), _TEXTS),
            )
            texts = tables.read(new_level, _TEXTS)
            entries = self._sharded(
                texts.mapInArrow(self.sampling.sample, SUFFIX_SCHEMA), _SUFFIXES
            )
            tables.write(
                new_level,
                _SUFFIXES,
                entries.sortWithinPartitions("prefix").mapInArrow(
                    as_pages, PAGE_SCHEMA
                ),
            )
            ties, known_repeats = self._merge_scan(tables.pages(levels), batch_id)
            verified_repeats = self._compare_in_full(
                ties, {level: tables.texts(level) for level in levels}, batch_id
            )
            repeats = self._gather(verified_repeats, known_repeats)
            levels = tables.merge_equal_sizes(levels)
        manifest = {
            "sampling": asdict(self.sampling),
            "n_shards": self.n_shards,
            "levels": [*map(asdict, levels)],
        }
        commit_manifest(self.spark, self.folder, batch_id + 1, manifest)
        self.levels = levels

        cleaned = texts.join(
            repeats.hint("shuffle_hash"), DOCUMENT_KEY, "left"
        ).mapInArrow(remove_repeats, RESULT_SCHEMA)
        return cleaned.withColumn("copy", explode(sequence(lit(1), "n_rows"))).drop(
            "copy", "n_rows"
        )

    @contextmanager
    def _catalogued(self) -> Iterator["_LevelTables"]:
        tables = _LevelTables(self.spark, self.folder, self.n_shards)
        shuffle_settings = {"spark.sql.shuffle.partitions": str(self.n_shards)}
        try:
            with settings(
                self.spark, WRITE_SETTINGS | _SCAN_SETTINGS | shuffle_settings
            ):
                yield tables
        finally:
            tables.close()

    def _sharded(self, df: DataFrame, spec: _BucketedTableSpec) -> DataFrame:
        return df.repartition(self.n_shards, *spec.key)

    def _merge_scan(
        self, pages: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the entries whose seed occurs in this batch and at least once more, and the batch's known repeats."""
        scan = partial(
            scan_arrays, newest_batch=batch_id, seed_length=self.sampling.seed_length
        )
        scanned = stage(pages.mapInArrow(scan, SUFFIX_SCHEMA), "tied-seeds")
        is_salted = octet_length("prefix") > self.sampling.seed_length
        unsalted = scanned.filter(~is_salted)
        seed = substring("prefix", 1, self.sampling.seed_length)
        desalted = scanned.filter(is_salted & ~col("repeated")).withColumn(
            "prefix", seed
        )
        ties = unsalted.unionByName(
            stage(desalted.join(unsalted, "prefix", "semi"), "tied-numbered")
        )
        return ties.withColumn("group", F.hash("prefix").cast("long")), scanned.filter(
            "repeated"
        )

    def _compare_in_full(
        self, ties: DataFrame, texts_by_level: dict[Level, DataFrame], batch_id: int
    ) -> DataFrame:
        """Verify tied entries at the full match length and return the duplicate byte ranges in this batch."""
        hot_keys = stage(
            ties.groupBy("group").count().filter(col("count") > CROWD_SIZE),
            "crowded-seeds",
        )
        tie = struct("start", "n_windows", "group", isnotnull("count").alias("crowded"))

        def join_ties(level: Level) -> DataFrame:
            level_ties = ties.filter(
                col("batch").between(
                    level.first_batch, level.first_batch + level.n_batches - 1
                )
            )
            by_document = self._sharded(
                level_ties.join(hot_keys, "group", "left"), _TEXTS
            ).groupBy(*DOCUMENT_KEY)
            doc_ties = by_document.agg(sort_array(collect_list(tie)).alias("ties"))
            return texts_by_level[level].join(
                doc_ties.hint("shuffle_hash"), DOCUMENT_KEY
            )

        return (
            union_all(map(join_ties, texts_by_level))
            .mapInArrow(
                partial(self.sampling.cut_pieces, newest_batch=batch_id), PIECE_SCHEMA
            )
            .repartition(self.n_shards, "group")
            .sortWithinPartitions("group", *DOCUMENT_KEY, "start")
            .mapInArrow(self.sampling.find_repeats, REPEAT_SCHEMA)
            .filter(col("batch") == batch_id)
        )

    def _gather(
        self, verified_repeats: DataFrame, known_repeats: DataFrame
    ) -> DataFrame:
        """Collect verified and known duplicate ranges into a sorted `repeats` array per affected document."""
        end = col("start") + col("n_windows") + (self.sampling.min_length - 1)
        repeats = verified_repeats.unionByName(
            known_repeats.select(*DOCUMENT_KEY, "start", end.alias("end"))
        )
        sorted_ranges = sort_array(collect_list(struct("start", "end"))).alias(
            "repeats"
        )
        return stage(
            self._sharded(repeats, _TEXTS).groupBy(*DOCUMENT_KEY).agg(sorted_ranges),
            "repeats",
        )


class _LevelTables:
    """Registers levels as external tables, since Spark reads bucketing metadata only from its catalog."""

    def __init__(self, spark: SparkSession, folder: str, n_shards: int):
        self.spark = spark
        self.folder = folder
        self.n_shards = n_shards
        self.declared: set[str] = set()

    def _table(self, level: Level, spec: _BucketedTableSpec) -> str:
        table = f"{level.name}_{spec.name}"
        key = ", ".join(spec.key)
        if table not in self.declared:
            location = f"{self.folder}/{level.name}/{spec.name}".replace(
                "\\", "\\\\"
            ).replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({spec.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.n_shards} BUCKETS LOCATION '{location}'"
            )
            self.declared.add(table)
        return table

    def write(self, level: Level, spec: _BucketedTableSpec, df: DataFrame) -> None:
        df.write.insertInto(self._table(level, spec))

    def read(self, level: Level, spec: _BucketedTableSpec) -> DataFrame:
        return self.spark.table(self._table(level, spec))

    def texts(self, level: Level) -> DataFrame:
        """Read the level's non-empty texts, the only ones a later batch can match."""
        return self.read(level, _TEXTS).filter("octet_length(text) > 0")

    def pages(self, levels: list[Level]) -> DataFrame:
        """Read the levels' suffix array pages, sorted within each shard. Bucketing lets Spark skip the shuffle."""
        # The filter forces row-based output. A union of columnar scans claims to preserve partitioning, but does not.
        pages = union_all(
            self.read(level, _SUFFIXES).filter("octet_length(prefixes) > 0")
            for level in levels
        )
        return pages.repartition(self.n_shards, "prefix").sortWithinPartitions("prefix")

    def merge_equal_sizes(self, levels: list[Level]) -> list[Level]:
        """Run cascading compactions of equal-sized trailing levels as one multi-way merge. Return the active levels."""
        start = len(levels) - 1
        n_batches = levels[-1].n_batches
        while start and levels[start - 1].n_batches == n_batches:
            start, n_batches = start - 1, 2 * n_batches
        if start == len(levels) - 1:
            return levels
        merged = Level.new(levels[start].first_batch, n_batches)
        self.write(merged, _TEXTS, union_all(map(self.texts, levels[start:])))
        self.write(
            merged,
            _SUFFIXES,
            self.pages(levels[start:]).mapInArrow(merge_arrays, PAGE_SCHEMA),
        )
        return [*levels[:start], merged]

    def close(self) -> None:
        """Drop the external tables from the catalog, leaving their data files in place."""
        for table in self.declared:
            self.spark.sql(f"DROP TABLE {table}")


def _distinct_documents(docs: DataFrame, batch_id: int) -> DataFrame:
    texts = select_compact_keyed_texts(docs).withColumn("batch", lit(batch_id))
    return texts.groupBy(*DOCUMENT_KEY).agg(
        first(col("doc_id").cast("long")).alias("doc_id"),
        count("*").alias("n_rows"),
        first(col("text").cast("binary")).alias("text"),
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    seed_length: int = SEED_LENGTH,
    n_batches: int = 3,
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that also occurs earlier in the corpus.

    Texts are compared as UTF-8 and matches never span documents. Earlier means a smaller `doc_id`, or a smaller offset
    in the same document. Overlapping matches count, and all matching uses the original input. The corpus is added to a
    new index in `n_batches` id ranges. Neither `n_batches` nor `seed_length` affects the result.

    Returns one row per input row: `doc_id`, `n_bytes`, `removed` (maximal byte ranges `(start, end)`) and the `kept`
    bytes, which may be cut mid-character. Null texts are treated as empty. Null ids sort last, texts sharing an id
    are ordered by hash, and duplicate rows count as one document and get the same result.
    Long texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    if n_batches < 1:
        raise ValueError("n_batches must be at least 1")
    spark = docs.sparkSession
    index = SuffixIndex(
        spark, new_folder_path(spark, "suffix-index"), min_length, seed_length
    )
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    bounds = sorted(
        set(docs.select(approx_percentile(id_sort_key(), quantiles)).first()[0] or [])
    )[:-1]
    cleaned = []
    for lower, upper in zip([None, *bounds], [*bounds, None]):
        batch = docs if lower is None else docs.filter(id_sort_key() > lower)
        cleaned.append(
            index.add(batch if upper is None else batch.filter(id_sort_key() <= upper))
        )
    return union_all(cleaned)
