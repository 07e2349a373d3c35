import json
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lower

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_equal_unordered,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from wardlab.llm.token_counts import TokenCountCache, bloom_filter_misses
from wardlab.llm.tokenizer import TokenizerFile, encode_each, split_words

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]
EDGE_CASE_FRAGMENTS = [
    *"aZ1 \n\t\r.,'|<>=éÀΣİ日😀\x00\x1c\x85 ̸́ 　",
    *"あア한ᅡᆨकि。，？\u3099\u2003\u2028\u180e\u200b\ufeff",
    *(
        "  ",
        "'s",
        "'ll",
        "'T",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "J̌",
        "word",
    ),
]


def reference_token_counts(tokenizer_file, rows):
    tokenizer = tokenizer_file.load()
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_split_words_preserves_token_ids(name):
    tokenizer_file = TokenizerFile.read(name)
    rng = random.Random(0)
    texts = pa.array(
        [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
            for _ in range(20_000)
        ]
    )
    words, offsets = split_words(texts)
    word_ids = encode_each(tokenizer_file.load(), words).to_pylist()
    assert tokenizer_file.encodes_by_word() and len(words) > len(texts)
    concatenated_ids = [
        sum(word_ids[start:end], []) for start, end in zip(offsets, offsets[1:])
    ]
    assert concatenated_ids == encode_each(tokenizer_file.load(), texts).to_pylist()


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize(
    "sentence",
    [
        "这是测试用的句子，没有空格。",
        "시험용으로 지어낸 문장입니다. ",
        "यह परीक्षण का वाक्य है। ",
    ],
)
def test_long_texts_in_any_script_are_split_into_short_words(name, sentence):
    tokenizer = TokenizerFile.read(name).load()
    text = sentence * 1000
    words, _ = split_words(pa.array([text]))
    assert max(map(len, words.to_pylist())) <= 40
    assert (
        encode_each(tokenizer, words).flatten().to_pylist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_token_counts_match_reference_tokenizer(
    spark, small_dir, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("wardlab.llm.token_counts.COUNT_BYTES", 5000)
    monkeypatch.setattr("wardlab.llm.token_counts.REMEMBERED_BYTES", 30_000)
    tokenizer_file = TokenizerFile.read(TOKENIZERS[0])
    rows = [*read_table_rows(small_dir), *EDGE_CASE_ROWS, (1, "a <|endoftext|> b")]
    assert_rows_equal_unordered(
        TokenCountCache(spark, str(tmp_path), tokenizer_file).count_tokens(
            make_documents_df(spark, rows)
        ),
        reference_token_counts(tokenizer_file, rows),
    )


def test_only_distinct_cache_misses_are_encoded(spark, tmp_path):
    tokenizer_file = TokenizerFile.read(TOKENIZERS[0])
    cache = TokenCountCache(spark, str(tmp_path), tokenizer_file)
    cache.count_tokens(
        make_documents_df(spark, [(1, "one two"), (2, "one two"), (3, None), (4, "")])
    )
    assert cache.stored().count() == 2

    counts_df = cache.count_tokens(
        make_documents_df(spark, [(5, "ONE two"), (6, "Three")]), normalise=lower
    )
    assert_rows_equal_unordered(
        counts_df,
        reference_token_counts(tokenizer_file, [(5, "one two"), (6, "three")]),
    )
    assert cache.stored().count() == 3

    cache_files = set(cache.stored().inputFiles())
    assert_rows_equal_unordered(
        cache.count_tokens(make_documents_df(spark, [(7, "three")])), [(7, 5, 1)]
    )
    assert set(cache.stored().inputFiles()) == cache_files


def test_cache_hits_are_filtered_out_before_any_text_is_shuffled(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("wardlab.llm.token_counts.FILTER_CELLS", 128)
    contents_df = spark.range(21_000).selectExpr(
        "string(id) AS text", "unhex(sha2(string(id), 256)) AS digest"
    )
    filtered_df = bloom_filter_misses(
        contents_df,
        spark.range(1000).selectExpr("unhex(sha2(string(id), 256)) AS digest"),
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("BroadcastExchange")[0]
    actual_ids = {int(row.text) for row in filtered_df.collect()}
    assert actual_ids >= set(range(1000)) and len(actual_ids) < 1000 + 20_000 / 25


@pytest.mark.parametrize("n_cells", [1, 1 << 20])
def test_warm_cache_encodes_only_misses_regardless_of_bloom_filter_saturation(
    spark, tmp_path, monkeypatch, n_cells
):
    monkeypatch.setattr("wardlab.llm.token_counts.FILTER_CELLS", n_cells)
    tokenizer_file = TokenizerFile.read(TOKENIZERS[0])
    rows = [*((seed, generate_text(seed, 20)) for seed in range(200)), *EDGE_CASE_ROWS]
    cache = TokenCountCache(spark, str(tmp_path), tokenizer_file)
    cache.count_tokens(make_documents_df(spark, rows[::2]))
    assert_rows_equal_unordered(
        cache.count_tokens(make_documents_df(spark, rows)),
        reference_token_counts(tokenizer_file, rows),
    )
    assert cache.stored().count() == len({text or "" for _, text in rows})


def test_counts_are_cached_per_tokenizer_version(spark, tmp_path):
    original_file = TokenizerFile.read(TOKENIZERS[0])
    rows = [(1, "hospitalized,again")]
    spec = json.loads(original_file.content)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    modified_file = TokenizerFile(json.dumps(spec))
    assert not modified_file.encodes_by_word() and reference_token_counts(
        modified_file, rows
    ) != reference_token_counts(original_file, rows)
    for tokenizer_file in (original_file, modified_file):
        counts_df = TokenCountCache(spark, str(tmp_path), tokenizer_file).count_tokens(
            make_documents_df(spark, rows)
        )
        assert_rows_equal_unordered(
            counts_df, reference_token_counts(tokenizer_file, rows)
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path), TokenizerFile.read(TOKENIZERS[0]))
    assert cache.count_tokens(make_documents_df(spark, [])).collect() == []
