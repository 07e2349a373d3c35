"""Test that sets are binary-packed wherever a nearest-patient search replicates them many times."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.populations import make_patient_sets_df
from tests.test_nearest_patients import LISTS_SCHEMA, make_random_sets
from wardlab.functions.batches import pack_sets, unpack_sets
from wardlab.operators.neighbor_circles import candidates_from_circles
from wardlab.operators.neighbor_descent import candidates_from_windows
from wardlab.plans.parallel import create_literal_df
from wardlab.plans.storage import measure


def get_search_input_types(candidates_df):
    """Return the concatenated schema strings of the inputs sent to the search tasks."""
    plan = candidates_df._jdf.queryExecution().optimizedPlan()
    return "".join(
        plan.children().apply(index).schema().catalogString()
        for index in range(plan.children().size())
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300), max_size=9),
        max_size=6,
    )
)
def test_packing_round_trips_any_int64_values(lists):
    packed = pack_sets(pa.array([[1], [2], *lists], pa.list_(pa.int64()))[1:])
    assert [*map(sorted, unpack_sets(packed[1:]).to_pylist())] == [*map(sorted, lists)]


def test_small_deltas_are_encoded_in_one_byte_each():
    assert (
        len(pack_sets(pa.array([[*range(2**34, 2**34 + 3000, 100)]]))[0].as_py())
        == 5 + 29
    )


def test_local_join_inputs_are_packed(spark):
    lists = measure(
        create_literal_df(
            spark,
            LISTS_SCHEMA,
            [
                (patient, [1 - patient], [0.5], [True], [patient, 7])
                for patient in (0, 1)
            ],
        )
    )
    assert "concepts:binary,neighbor_ids:binary" in get_search_input_types(
        candidates_from_circles(lists, length=3, seed=0)
    )


def test_window_search_inputs_are_packed(spark):
    assert "concepts:binary" in get_search_input_types(
        candidates_from_windows(
            make_patient_sets_df(spark, make_random_sets(20)), 3, 2, 8, seed=0
        )
    )
