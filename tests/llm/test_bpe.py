import hashlib
import random
import struct

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_equal_unordered,
    make_documents_df,
    read_table_rows,
)
from tests.llm.test_token_counts import TOKENIZERS, EDGE_CASE_FRAGMENTS
from wardlab.llm import bpe
from wardlab.llm.tokenizer import TokenizerFile
from wardlab.plans.parallel import create_literal_df


def reference_round_trip(tokenizer_file, rows):
    tokenizer = tokenizer_file.load()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        yield doc_id, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(
            decoded.encode()
        ).hexdigest(), packed


@pytest.mark.parametrize(
    ("name", "room"), [(TOKENIZERS[1], 20_000), (TOKENIZERS[0], 0)]
)
def test_round_trip_matches_reference_regardless_of_common_word_budget(
    spark, small_dir, as_if_large, monkeypatch, name, room
):
    monkeypatch.setattr("wardlab.llm.bpe.COMMON_WORD_BYTES", room)
    monkeypatch.setattr("wardlab.llm.bpe.SPLIT_BYTES", 5000)
    rng = random.Random(room)
    tokenizer_file = TokenizerFile.read(name)
    fuzzed_rows = [
        (doc_id, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=40)))
        for doc_id in range(200)
    ]
    rows = [*read_table_rows(small_dir)[:60], *EDGE_CASE_ROWS, *fuzzed_rows]
    assert_rows_equal_unordered(
        bpe.round_trip(make_documents_df(spark, rows), tokenizer_file),
        reference_round_trip(tokenizer_file, rows),
    )


def test_byte_level_encoding_is_lossless(spark):
    tokenizer_file = TokenizerFile.read(TOKENIZERS[0])
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, EDGE_CASE_ROWS), tokenizer_file),
        tokenizer_file,
    ).select("doc_id", "decoded")
    assert_rows_equal_unordered(
        decoded_df, [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    )


def test_word_table_has_one_row_per_distinct_word(spark):
    words_df = bpe.build_word_table(
        make_documents_df(spark, [(1, "a b b."), (2, "a b")]),
        TokenizerFile.read(TOKENIZERS[1]),
    )
    assert_rows_equal_unordered(
        words_df.drop("ids"), [(b"a", 2), (b" b", 3), (b".", 1)]
    )


def test_decode_skips_null_and_unknown_token_ids(spark):
    tokenizer_file = TokenizerFile.read(TOKENIZERS[0])
    text = "Grüße aus 日本, and a few more words."
    ids = tokenizer_file.load().encode(text).ids
    rows = [("a", ids), ("b", None), ("c", []), ("d", [None, 99_999, *ids])]
    decoded_df = bpe.decode(
        create_literal_df(spark, "piece string, ids array<int>", rows).coalesce(1),
        tokenizer_file,
    )
    assert_rows_equal_unordered(
        decoded_df, [("a", text), ("b", ""), ("c", ""), ("d", text)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.round_trip(
            make_documents_df(spark, []), TokenizerFile.read(TOKENIZERS[1])
        ).collect()
        == []
    )
