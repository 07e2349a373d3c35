"""Test that group assignments and member records are packed into bundles compactly and losslessly."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import collect_sorted_rows
from tests.populations import make_patient_sets_df
from tests.test_nearest_patients import make_random_sets
from wardlab.functions.batches import pack_sets
from wardlab.operators import bundles

SET_TYPE = pa.list_(pa.int64())
NUMBERS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9)


def round_trip(column):
    return bundles.unpack_column(
        pa.scalar(bundles.pack_column(column)), column.type
    ).to_pylist()


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(NUMBERS, max_size=9), NUMBERS, st.floats(0, 1), st.booleans()
        ),
        min_size=1,
    )
)
def test_packed_columns_round_trip(rows):
    sets, *scalar_columns = map(list, zip(*rows))
    assert round_trip(pa.array([[1], *sets], SET_TYPE)[1:]) == [*map(sorted, sets)]
    assert [round_trip(pa.array(column)) for column in scalar_columns] == scalar_columns


def test_packing_uses_about_one_byte_per_concept_even_for_large_ids():
    rng = np.random.default_rng(0)
    vocabulary = rng.integers(2**30, size=1000)
    sets = pa.array([rng.choice(vocabulary, 30, replace=False) for _ in range(5000)])
    assert len(bundles.pack_column(sets)) < min(
        1.1 * 30 * 5000, pack_sets(sets).nbytes / 3
    )


def test_bundle_contains_complete_groups_and_deduplicated_members(spark, monkeypatch):
    monkeypatch.setattr(bundles, "PAGED_SEATS", 50)
    monkeypatch.setattr(bundles, "PAGED_BYTES", 2000)
    population = make_random_sets(90)
    rng = np.random.default_rng(0)
    sets_type = SET_TYPE
    assignments = [
        (ward, int(patient_id))
        for ward in range(-3, 30)
        for patient_id in rng.choice(list(population)[:40], 9)
    ]

    def search(assignment_pages, member_pages):
        members = bundles.unpack_pages(
            member_pages, patient_id=pa.int64(), concepts=sets_type
        )
        bundle_assignments = bundles.unpack_pages(
            assignment_pages, ward=pa.int64(), patient_id=pa.int64()
        )
        ids = members["patient_id"].to_pylist()
        wards = bundle_assignments["ward"].to_pylist()
        if sorted(ids) != sorted(set(bundle_assignments["patient_id"].to_pylist())) or {
            *map(wards.count, wards)
        } != {9}:
            raise ValueError(
                "the bundle has the wrong members or only a part of a group"
            )
        return bundle_assignments.append_column(
            "concepts",
            members["concepts"].take(
                [*map(ids.index, bundle_assignments[1].to_pylist())]
            ),
        )

    assignments_df = spark.createDataFrame(assignments, "ward long, patient_id long")
    schema = "ward long, patient_id long"
    members = make_patient_sets_df(spark, population)
    actual_df = bundles.search_bundles(
        assignments_df, "ward", members, 20, search, f"{schema}, concepts array<long>"
    )
    expected = sorted(
        (ward, patient_id, *sorted(population[patient_id]))
        for ward, patient_id in assignments
    )
    assert (
        sorted(
            (ward, patient_id, *concepts)
            for ward, patient_id, concepts in collect_sorted_rows(actual_df)
        )
        == expected
    )
