"""Tests for column expressions. All malformed values are synthetic."""

import re
from contextlib import suppress
from datetime import datetime, timedelta
from itertools import takewhile
from random import Random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit

from tests.comparison import assert_rows_equal
from tests.tables import NUMERIC_STRINGS, TIMESTAMP_STRINGS
from wardlab.functions import text, vectors
from wardlab.plans.parallel import create_literal_df


def assert_function_outputs(spark, function, expected):
    input_df = create_literal_df(spark, "text string", zip(expected))
    assert_rows_equal(input_df.select("text", function(col("text"))), expected.items())


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_parse_instant_requires_valid_timestamp_with_offset(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    valid_cases = {
        "2020-01-01T07:00:00-05": datetime(2020, 1, 1, 12),
        "2020-01-01T21:30:00+0930": datetime(2020, 1, 1, 12),
        "2020-02-29T23:59:59-1800": datetime(2020, 3, 1, 17, 59, 59),
    }
    assert_function_outputs(
        spark,
        text.parse_instant,
        dict.fromkeys([*TIMESTAMP_STRINGS, "2020-01-01T12:00:00Z\n"]) | valid_cases,
    )


def test_parse_instant_uses_custom_format(spark):
    expected = {
        "03/07/2020 14:05": datetime(2020, 3, 7, 14, 5),
        "13/07/2020 14:05": None,
    }
    assert_function_outputs(
        spark, lambda column: text.parse_instant(column, "MM/dd/yyyy HH:mm"), expected
    )


def test_parse_leading_number_extracts_numeric_prefix(spark):
    valid_cases = {
        "1,234.5 H": 1234.5,
        "7e2": 7.0,
        "4.5E-1": 0.45,
        "5E+2": 5.0,
        ".5": 0.5,
        "5.": 5.0,
        "-0.25": -0.25,
    }
    valid_cases |= {"1.2.3": 1.2, ",5": 5.0, "1E999": float("inf")}
    assert_function_outputs(
        spark, text.parse_leading_number, dict.fromkeys(NUMERIC_STRINGS) | valid_cases
    )


def test_parse_whole_number_accepts_only_sign_and_digits(spark):
    invalid_cases = dict.fromkeys(
        ["9.0", "1.6E9", " 9", "9 ", "９", "+", "", "9223372036854775808", None]
    )
    assert_function_outputs(
        spark,
        text.parse_whole_number,
        invalid_cases | {"009": 9, "+9": 9, "-9": -9, "0" * 30 + "1": 1},
    )


def test_icd9_category_keeps_four_characters_for_external_cause_codes(spark):
    assert_function_outputs(
        spark,
        text.icd9_category,
        {"E8353": "E835", "e8353": "e83", "V6308": "V63", "05963": "059", "E8": "E8"},
    )


def test_jaccard_of_an_empty_set_is_zero(spark):
    pairs_df = create_literal_df(
        spark,
        "a array<int>, b array<int>",
        [([1, 2, 3], [2, 3, 4]), ([], [1]), ([], [])],
    )
    assert_rows_equal(
        pairs_df.select(vectors.jaccard("a", "b")), [(0.5,), (0.0,), (0.0,)]
    )


def test_sparse_vectors_round_trip_through_ml_vectors(spark):
    df = create_literal_df(
        spark,
        "indices array<int>, cells array<double>",
        [([0, 3], [0.1, 1e-300]), ([], [])],
    )
    dense = vector_to_array(
        vectors.sparse_ml_vector(lit(4), col("indices"), col("cells"))
    )
    assert_rows_equal(
        df.select(dense), [([0.1, 0.0, 0.0, 1e-300],), ([0.0] * 4,)], tolerance=0
    )


def reference_parse_instant(value):
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d([0-5]\d)?)", value):
        return None
    try:
        instant = datetime.fromisoformat(value)
    except ValueError:
        return None
    return (
        instant
        if abs(instant.utcoffset()) <= timedelta(hours=18)
        and instant.hour == int(value[11:13])
        else None
    )


def reference_parse_number(value):
    """Remove commas and parse the longest prefix of allowed characters that is a valid float, or return None."""
    prefix = "".join(
        takewhile(
            lambda character: character in "0123456789.-E", value.replace(",", "")
        )
    )
    for length in range(len(prefix), 0, -1):
        with suppress(ValueError):
            return float(prefix[:length])
    return None


def test_parse_instant_matches_reference_on_fuzzed_input(spark):
    rng, fuzzed_values = Random(0), set()
    for _ in range(4000):
        characters = list(
            rng.choice(
                [
                    "2020-02-29T23:59:59Z",
                    "1582-10-10T00:30:00+1759",
                    "2019-12-31T12:00:00-08",
                ]
            )
        )
        for _ in range(rng.randint(1, 2)):
            characters[rng.randrange(1, len(characters))] = rng.choice(
                [*"0123456789" * 3, *"-+:TZ ", ""]
            )
        fuzzed_values.add("".join(characters))
    assert_function_outputs(
        spark,
        text.parse_instant,
        {value: reference_parse_instant(value) for value in fuzzed_values},
    )


def test_parse_leading_number_matches_reference_on_fuzzed_input(spark):
    rng = Random(0)
    fuzzed_values = {
        "".join(rng.choices("01239.,-+Ee fd", k=rng.randint(1, 7))) for _ in range(5000)
    }
    assert_function_outputs(
        spark,
        text.parse_leading_number,
        {value: reference_parse_number(value) for value in fuzzed_values},
    )
