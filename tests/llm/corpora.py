"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash

from wardlab.plans.parallel import create_literal_df

SYLLABLES = ["ka", "lo", "mi", "nu", "pé", "ra", "si", "tö", "ve", "zu", "an", "el"]

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "doc_key",
    "key",
    "digest",
    "kept",
    "ids",
    "word",
    "score",
    "n_words",
    "a.b c",
)


def generate_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (101, None),
    (102, ""),
    (103, " \t\r\n\x0b\x0c"),
    (104, "?!"),
    (105, "日本語のテキスト 😀 İΣ x\x00y " * 12),
    (106, generate_text("long", 40_000)),
    (107, "a" * 5000),
    (108, generate_text("twice", 60)),
    (108, generate_text("twice", 60)),
    (109, generate_text("one", 60)),
    (109, generate_text("other", 60)),
    (None, generate_text("twice", 60)),
    (None, generate_text("nameless", 60)),
    (None, None),
    (-5, generate_text("negative", 3)),
    (2**62, generate_text("negative", 3)),
]


# Each id has three distinct texts that share nearly all their lines, so tie-breaking decides which one keeps them.
TIED_ROWS = [
    (
        doc_id,
        "\n".join(
            [
                first_line,
                *(generate_text(f"tie {doc_id} {line}", 15) for line in range(6)),
            ]
        ),
    )
    for doc_id in (1, 2, 3, -4, None)
    for first_line in "abc"
]


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra passthrough columns that operators must not modify."""
    extra_fields = "".join(f", `{name}` string" for name in CLASHING_COLUMNS)
    return create_literal_df(
        spark, schema + extra_fields, [(*row, *CLASHING_COLUMNS) for row in rows]
    ).repartition(3)


def read_table_rows(data_dir, table="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_corpus(output_dir, rows, items=()):
    """Write documents `(doc_id, text, lang)` and benchmark items `(item_id, text)` as Parquet inputs for reports."""
    tables = {
        "documents": (
            rows,
            pa.struct({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}),
        ),
        "benchmark": (items, pa.struct({"item_id": pa.int64(), "text": pa.string()})),
    }
    for name, (values, row_type) in tables.items():
        pq.write_table(
            pa.Table.from_struct_array(pa.array(values, row_type)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def corpus_order(row):
    """Return a document's sort key: its id (nulls last), then the signed XXH64 hash of its id and text."""
    doc_id, text = row
    seed = (
        42
        if doc_id is None
        else xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    )
    return (
        doc_id is None,
        doc_id or 0,
        int.from_bytes(xxhash.xxh64_digest((text or "").encode(), seed), signed=True),
    )


def sort_in_corpus_order(rows):
    """Return the distinct documents sorted by `corpus_order`."""
    return sorted(set(rows), key=corpus_order)


def split_into_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def positions_to_spans(positions):
    """Merge consecutive positions into half-open (start, end) spans."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    return tuple(
        zip(
            starts,
            sorted(
                position + 1 for position in positions if position + 1 not in positions
            ),
        )
    )


def _to_hashable(value):
    if isinstance(value, bytearray):
        return bytes(value)
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def assert_rows_equal_unordered(df, expected):
    actual, expected = Counter(map(_to_hashable, df.collect())), Counter(
        map(_to_hashable, expected)
    )
    differences = [
        [str(row)[:300] for row in diff][:3]
        for diff in (actual - expected, expected - actual)
    ]
    assert actual == expected, f"unexpected and missing rows: {differences}"
