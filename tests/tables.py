"""Small raw tables for the tests. All patients, records and malformed values are synthetic."""

import csv
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wardlab.networks.architectures import SIGNAL_NETWORKS, VISIT
from wardlab.sources.tables import COLUMNS, SAMPLE_COLUMNS, SPLITS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}


def write_parquet(path, table_name, rows):
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in COLUMNS[table_name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir, **tables):
    """Write all raw tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in COLUMNS:
        write_parquet(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_csv_file(path, header, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])


def make_wave_segments(n_segments, seed=0):
    """Generate noisy sine waves with class-dependent frequency and amplitude, 20% each for validation and test."""
    rng = np.random.default_rng(seed)
    time = np.arange(len(SAMPLE_COLUMNS))
    rows = []
    for i in range(n_segments):
        y = i % 5 + 1
        samples = 20 * y * np.sin(
            time * y / 6 + rng.uniform(0, 2 * np.pi)
        ) + rng.normal(0, 3, len(time))
        rows.append(
            (
                7 * i,
                SPLITS[max(i // 5 % 5 - 2, 0)],
                *samples.astype(np.float32).tolist(),
                y,
            )
        )
    return rows


def _make_network_weight_rows():
    rng = np.random.default_rng(1)
    input_dims = {
        **dict.fromkeys(SIGNAL_NETWORKS.values(), len(SAMPLE_COLUMNS)),
        VISIT: 5,
    }
    return [
        (
            f"{network.name}.{name}",
            list(tensor.shape),
            (tensor + rng.normal(0, 0.05, tensor.shape)).ravel().tolist(),
        )
        for network, input_dim in input_dims.items()
        for name, tensor in network.for_raw_inputs(
            network.fresh_weights(input_dim, seed=2), 50.0
        ).items()
    ]


NOON = "2020-01-01T12:00:00Z"
LONG_NAME = 'Compound "A\\B", 5° ±\t' * 300
TIMESTAMP_STRINGS = [
    "2020-01-01T07:00:00-05",
    "2020-01-01T21:30:00+0930",
    "2020-02-29T23:59:59-1800",
    "2020-01-01T12:00:00+1801",
    "2020-01-01T12:00:00+0160",
    "2020-01-01T12:00:00+05:30",
    "2020-13-01T12:00:00Z",
    "2021-02-29T12:00:00Z",
    "2020-01-01T24:00:00Z",
    "2020-01-01T12:00:60Z",
    "2020-01-01T12:00:00",
    "2020-01-01 12:00:00Z",
    " 2020-01-01T12:00:00Z",
    "2020-01-01T12:00:00Z later",
    "",
    None,
]
NUMERIC_STRINGS = [
    "1,234.5 H",
    "7e2",
    "4.5E-1",
    "5E+2",
    ".5",
    "5.",
    "-0.25",
    "1.2.3",
    ",5",
    "1E999",
    "NaN",
    "<0.1",
    "+4",
    " 9",
    "-",
    ".",
    "１２",
    "",
    None,
]
FLAT_SIGNAL = (0.0,) * (len(SAMPLE_COLUMNS) - 1)

EDGE_CASE_TABLES = {
    "encounters": [
        *(
            (f"E-{member_id}", member_id, NOON)
            for member_id in (
                "diet",
                "insulin",
                "pills first",
                "tie",
                "untimed",
                "both types",
            )
        ),
        ("E-shared", "related", NOON),
        ("E-shared", "related", NOON),
        ("E-shared", ' odd\t"id" é', "2023-06-01T00:00:00Z"),
        ("E-near", "control", "2022-12-31T23:00:00-05"),
        ("E-bare", "no diagnosis", NOON),
        ("E-nobody", None, NOON),
        ("", "no id", NOON),
        (None, None, None),
    ],
    "encounter_dx": [
        *(
            (f"E-{member_id}", "250.3")
            for member_id in (
                "diet",
                "insulin",
                "pills first",
                "tie",
                "untimed",
                "both types",
            )
        ),
        ("E-both types", "250.01"),
        *(("E-shared", code) for code in ("V77.1", "V77.1", "metformin", "", None)),
        *(("E-near", code) for code in ("250", "v77.1", "648.0", " 250.00")),
        ("E-nobody", "250.30"),
        ("E-missing", "250.00"),
        ("", "250.00"),
        (None, "250.00"),
    ],
    "med_orders": [
        ("insulin", NOON, "LANTUS"),
        ("insulin", NOON, "glucatrol"),
        ("pills first", "2020-01-01T13:00:00+02", "Glucatrol "),
        ("pills first", NOON, "Insulin,Ultralente"),
        ("pills first", None, "lantus"),
        ("tie", NOON, "lantus"),
        ("tie", "2020-01-01T07:00:00-05", "metformin"),
        ("untimed", "unknown", "lantus"),
        ("untimed", NOON, "metformin"),
        ("related", NOON, "Metformin"),
        ("related", NOON, LONG_NAME),
        ("drugs only", None, "ÖL CRÈME"),
        *(("times", timestamp, "aspirin") for timestamp in TIMESTAMP_STRINGS),
        ("", NOON, "metformin"),
        ("no drug", NOON, ""),
        (None, None, None),
    ],
    "lab_results": [
        ("control", "2024-01-01T00:00:00Z", "Glucose", "110"),
        ("control", "2024-01-01T00:00:00Z", "glucose ", "500"),
        ("control", None, "HbA1c", "5.99"),
        ("related", NOON, "Bedside Glucose", "90"),
        ("on the limit", NOON, "Fasting Glucose", "110"),
        ("high a1c", NOON, "glucose, serum", "80"),
        ("high a1c", NOON, "Hemoglobin A1C", "6.0%"),
        ("high a1c", NOON, "Hemoglobin A1C", "6.0%"),
        ("a1c only", NOON, "hba1c", "9"),
        ("no number", NOON, "glucose", "pending"),
        ("zero", NOON, "base excess", "0"),
        *(("numbers", NOON, "count", number) for number in NUMERIC_STRINGS),
        (None, NOON, "glucose", "1"),
        ("", NOON, "glucose", "1"),
        ("no test", NOON, None, "1"),
    ],
    "filter_lists": [
        *(
            ("icd9_filter", entry)
            for entry in ("V77.1", "v77.1", "250.3", "", "glucose")
        ),
        *(
            ("lab_filter", entry)
            for entry in ("GLUCOSE", " hba1c", "Base Excess", "unused")
        ),
        *(
            ("med_filter", entry)
            for entry in ("Metformin", "metformin", "öl crème", LONG_NAME)
        ),
    ],
    "graph_patients": [
        ("9", "F", "1950-01-01", None),
        ("009", "F", "1950-01-01", "2020-01-01"),
        ("+2", None, None, None),
        ("2", "M", None, ""),
        *(
            (subject, "M", "1960-01-01", None)
            for subject in ("-3", "4", "5", "6", "7", "5000000000")
        ),
        *(
            (subject, "F", "1970-01-01", None)
            for subject in ("9.0", " 8", "n/a", "99999999999999999999", "", None)
        ),
    ],
    "graph_events": [
        *(
            (subject, "DIAGNOSTIC", "100", "hub", None, "1")
            for subject in ("9", "2", "-3", "4", "5", "6000000000")
        ),
        *(
            (subject, "MEDICATION", "100", "hub", "stray", "7")
            for subject in ("9", "2", "-3")
        ),
        *(
            ("09", "DIAGNOSTIC", "100", "hub", "stray", sequence)
            for sequence in ("10", "9", "3000000000", None)
        ),
        *(
            ("9", "LAB", date, "Sodium", value, "1")
            for date, value in (("5", "10"), ("5", "9"), ("6", ""), ("n/a", "z"))
        ),
        ("4", "LAB", None, "sodium", " ", None),
        ("4", "LAB", "-1", "sodium", "NaN", None),
        ("6000000000", "MEDICATION", "1.6E9", LONG_NAME, None, None),
        ("6", "MEDICATION", "0", LONG_NAME, None, None),
        ("7", "MEDICATION", "0", "\U0001f48a", None, None),
        ("7", "MEDICATION", "0", "ｚ", None, None),
        ("5", "LAB", "7", "valueless", None, None),
        ("5", "DIAGNOSTIC", "7", "", None, "1"),
        (" 9", "DIAGNOSTIC", "7", "lost", None, "1"),
        (None, "MEDICATION", None, None, None, None),
    ],
    "admissions": [
        (3, 1, datetime(2020, 1, 1), "train"),
        (2, 1, datetime(2020, 1, 1), "train"),
        (1, 1, None, "train"),
        (4, 1, datetime(2024, 1, 1), "train"),
        (5, 2, datetime(2019, 1, 1), "train"),
        (6, 3, datetime(2019, 1, 1), "train"),
        (7, 1, datetime(2024, 5, 1), "validation"),
        (8, 4, datetime(2018, 1, 1), "validation"),
        (9, 5_000_000_000, datetime(2018, 1, 1), "test"),
        (10, 5_000_000_000, datetime(2017, 1, 1), "test"),
        (11, 6, None, "test"),
    ],
    "diagnoses_icd": [
        *((1, code, "train") for code in ("E8353", "V6308", "05963", "0591", "0591")),
        *(
            (admission_id, code, "train")
            for admission_id, code in (
                (2, "e8353"),
                (3, " 250"),
                (4, "25.0"),
                (5, "E8"),
                (99, "777"),
            )
        ),
        (6, None, "train"),
        (6, "", "train"),
        (5, "05963", "validation"),
        (7, "9999", "validation"),
        (8, "7771", "validation"),
        *(
            (admission_id, code, "test")
            for admission_id, code in (
                (9, "0590"),
                (9, "0599"),
                (9, "V63"),
                (10, "888"),
                (11, "7770"),
            )
        ),
    ],
    "mortality_labels": [
        (1, 1, "train"),
        (2, 0, "train"),
        (3, None, "train"),
        (4, 0, "validation"),
        (6, 2, "test"),
        (7, 1, "test"),
    ],
    "eeg_segments": [
        *make_wave_segments(75),
        (1, "test", *FLAT_SIGNAL, 0.0, 1),
        (2, "test", *FLAT_SIGNAL, 0.0, 9),
        (3, "train", *FLAT_SIGNAL, 1.0, None),
        *(
            (segment_id, "train", *FLAT_SIGNAL, sample, 1)
            for segment_id, sample in ((4, None), (5, float("nan")), (6, float("-inf")))
        ),
    ],
    "network_weights": _make_network_weight_rows(),
}
