import random

import pyarrow.parquet as pq

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TIED_ROWS,
    assert_rows_equal_unordered,
    make_documents_df,
    sort_in_corpus_order,
    generate_text,
    positions_to_spans,
    read_table_rows,
)
from wardlab.llm.suffix_dedup import SuffixIndex, remove_repeated_passages
from wardlab.llm.suffix_pages import PAGE_SCHEMA, merge_arrays


def reference_suffix_dedup(rows, min_length=100, seen=None):
    seen = set() if seen is None else seen
    results = {}
    for doc_id, text in sort_in_corpus_order(rows):
        text_bytes, removed_positions = (text or "").encode(), set()
        for start in range(len(text_bytes) - min_length + 1):
            if text_bytes[start : start + min_length] in seen:
                removed_positions.update(range(start, start + min_length))
            seen.add(text_bytes[start : start + min_length])
        deduped_bytes = bytes(
            byte
            for position, byte in enumerate(text_bytes)
            if position not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(text_bytes),
            positions_to_spans(removed_positions),
            deduped_bytes,
        )
    return [results[row] for row in rows]


def test_matches_reference_on_corpus_and_edge_cases(spark, small_dir):
    passage = generate_text("passage", 200, "abcdefgh")
    boundary_rows = [
        (1000, passage),
        (1001, f"X{passage[:99]}X"),
        (1002, f"Y{passage[5:105]}Y"),
        (1003, passage[300:360]),
    ]
    rows = [
        *read_table_rows(small_dir)[:100],
        *EDGE_CASE_ROWS,
        *boundary_rows,
        (1004, passage[360:420]),
        (1005, "abc" * 200),
    ]
    expected = reference_suffix_dedup(rows)
    assert [row[2] for row in expected[-5:]] == [(), ((1, 101),), (), (), ((3, 600),)]
    assert_rows_equal_unordered(
        remove_repeated_passages(make_documents_df(spark, rows)), expected
    )


def test_reopened_index_merges_levels_and_deduplicates_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wardlab.llm.suffix_dedup.CROWD_SIZE", 8)
    monkeypatch.setattr("wardlab.llm.suffix_arrays.STRIDE_BYTES", 100)
    monkeypatch.setattr("wardlab.llm.suffix_arrays.CACHED_BYTES", 30)
    monkeypatch.setattr("wardlab.llm.suffix_arrays.REMEMBERED", 50)
    monkeypatch.setattr("wardlab.llm.suffix_pages.PAGE_ENTRIES", 7)
    monkeypatch.setattr("wardlab.llm.suffix_pages.MERGED_PAGES", 2)
    rng = random.Random(0)
    seen = set()
    level_sizes = []
    for _ in range(5):
        rows = [
            (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 150))))
            for doc_id in range(25)
        ]
        index = SuffixIndex(
            spark, str(tmp_path), min_length=17, seed_length=8, n_shards=2
        )
        assert_rows_equal_unordered(
            index.add(make_documents_df(spark, rows)),
            reference_suffix_dedup(rows, 17, seen),
        )
        level_sizes.append([level.n_batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    shards = [
        pq.read_table(file)["prefix"]
        for file in tmp_path.glob(f"{index.levels[0].name}/suffix_pages/part-*")
    ]
    assert len(shards) == 2 and all(shard == shard.sort() for shard in shards)
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("level_")
    ]


def test_levels_merge_without_shuffle(spark, tmp_path):
    index = SuffixIndex(spark, str(tmp_path), n_shards=2)
    index.add(make_documents_df(spark, [(1, generate_text("level", 100))]))
    with index._catalogued() as tables:
        merged_df = tables.pages(index.levels * 2).mapInArrow(merge_arrays, PAGE_SCHEMA)
        assert (
            "Exchange" not in merged_df._jdf.queryExecution().executedPlan().toString()
        )
        assert merged_df.rdd.getNumPartitions() == 2


def test_doc_id_ties_are_broken_by_text_hash(spark):
    expected = reference_suffix_dedup(TIED_ROWS)
    assert sum(not row[2] for row in expected) == len(TIED_ROWS) / 3
    assert_rows_equal_unordered(
        remove_repeated_passages(make_documents_df(spark, TIED_ROWS)), expected
    )


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
