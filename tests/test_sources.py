"""Tests for the file readers and writers. The malformed rows are synthetic."""

from itertools import product

import pytest

from tests.comparison import assert_rows_equal
from tests.tables import EDGE_CASE_TABLES, LONG_NAME, make_wave_segments, write_csv_file
from wardlab.operators.validation import profile_columns
from wardlab.plans.parallel import create_literal_df
from wardlab.sources import clinic, delimited, signals
from wardlab.sources.tables import SAMPLE_COLUMNS, SPLITS
from wardlab.sources.upsert_table import UpsertTable

EDGE_CASE_TEXTS = [
    " padded ",
    "4.50",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "a,b",
    "a\tb",
    "#hash",
    "錠 é",
    " ",
    LONG_NAME,
]


@pytest.fixture
def damaged_file(tmp_path):
    path = tmp_path / "my-Labs_2.csv"
    path.write_text(
        'id,Value.1,note\n1,4.50,""\n2,short\n3,too,long,line\n4," a,""b""\\",\n'
    )
    return str(path)


def test_malformed_rows_are_dropped_regardless_of_selected_columns(spark, damaged_file):
    df = delimited.read_csv(spark, damaged_file)
    assert_rows_equal(df, [("1", "4.50", None), ("4", ' a,"b"\\', None)])
    assert_rows_equal(df.select("id"), [("1",), ("4",)])
    assert df.count() == 2


def test_csv_files_are_registered_as_views_named_after_paths(spark, damaged_file):
    tables = delimited.register_csv_files(spark, [damaged_file])
    assert spark.sql("SELECT count(*) FROM Labs_2").first()[0] == 2
    expected = [
        ("Labs_2", "id", 1, 2, 0),
        ("Labs_2", "Value.1", 2, 2, 0),
        ("Labs_2", "note", 3, 2, 2),
    ]
    assert_rows_equal(profile_columns(tables), expected)


@pytest.mark.parametrize(
    "path, name",
    [("data/LAB.csv", "LAB"), ("data/lab", "lab"), ("a.b.txt", "txt"), ("é/", "é/")],
)
def test_table_name_is_derived_from_path(path, name):
    assert delimited.table_name_of(path) == name


def test_header_mismatch_raises(spark, damaged_file):
    with pytest.raises(ValueError, match="member_id"):
        delimited.select_and_cast(
            delimited.read_csv(spark, damaged_file), {"member_id": "string"}
        )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        delimited.read_csv(spark, damaged_file, ["note", "value", "id"]).collect()


def test_text_round_trips_through_csv_and_tsv(spark, tmp_path):
    generated_texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product("a \",\\\t#'\x01\xa0\u2028", repeat=length)
    ]
    expected = [(text, text) for text in EDGE_CASE_TEXTS + generated_texts]
    df = create_literal_df(spark, "a string, b string", expected)
    delimited.write_csv(df, f"{tmp_path}/csv")
    delimited.write_tsv(df, f"{tmp_path}/tsv")
    assert_rows_equal(delimited.read_csv(spark, f"{tmp_path}/csv"), expected)
    assert_rows_equal(
        delimited.read_tsv(spark, f"{tmp_path}/tsv", "a string, b string"), expected
    )


def test_filter_lists_are_lowercased_and_deduplicated(spark, tmp_path):
    for name in clinic.LIST_DOMAINS:
        (tmp_path / f"{name}.txt").write_text(
            "\n".join(
                entry
                for list_name, entry in EDGE_CASE_TABLES["filter_lists"]
                if list_name == name
            )
        )
    expected = {
        (name, entry.lower())
        for name, entry in EDGE_CASE_TABLES["filter_lists"]
        if entry
    }
    assert_rows_equal(
        clinic.clean_filter_lists(clinic.read_filter_lists(spark, str(tmp_path))),
        expected,
    )


def test_signal_rows_without_ids_are_numbered_in_file_order(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    lines = [row[2:] for row in make_wave_segments(40)]
    for split in SPLITS:
        header = [*map(str.upper, SAMPLE_COLUMNS), "y"]
        write_csv_file(
            tmp_path / f"seizure_{split}.csv",
            header[::-1],
            [line[::-1] for line in lines],
        )
    actual = sorted(
        signals.clean_signals(signals.read_signal_files(spark, str(tmp_path))).collect()
    )
    assert len({row.segment_id for row in actual}) == 3 * len(lines)
    assert [
        (*row.samples, row.label + 1) for row in actual if row.split_name == "test"
    ] == lines


def test_upserts_replace_by_key_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], "key int, value int", fan_in=2)
    expected, snapshots = {}, []
    for version in range(7):
        snapshots.append(dict(expected))
        changes = {0: version, None: version, version + 1: -version}
        table.upsert(
            create_literal_df(spark, table.schema, changes.items()),
            table.next_version(),
        )
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    for version, snapshot in enumerate(snapshots):
        assert_rows_equal(table.read(before=version), snapshot.items())
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/merged/5").select("key"), zip([None, 0, 5, 6])
    )


def test_uncommitted_upsert_is_ignored_and_can_be_retried(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], "key int, value int")
    table.upsert(create_literal_df(spark, table.schema, [(1, 1)]), 0)
    table.upsert(create_literal_df(spark, table.schema, [(1, 2), (2, 2)]), 1)
    (tmp_path / "changes" / "1" / "_SUCCESS").unlink()
    assert_rows_equal(table.read(), [(1, 1)])
    table.upsert(create_literal_df(spark, table.schema, [(1, 3)]), table.next_version())
    assert_rows_equal(table.read(), [(1, 3)])
