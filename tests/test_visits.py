"""Tests for visit sequences built from synthetic hospital stays."""

from tests.comparison import assert_rows_equal
from wardlab.operators import visits
from wardlab.queries import mortality
from wardlab.sources.stays import StayExtract


def test_visits_are_ordered_by_time_then_stay_id_with_null_times_last(
    spark, awkward_dir
):
    categories = [" 25", "059", "25.", "777", "E8", "E835", "V63", "e83"]
    assert_rows_equal(
        mortality.icd9_code_map(spark, awkward_dir), zip(categories, range(8))
    )
    assert_rows_equal(
        mortality.visit_sequences(spark, awkward_dir).filter("subject_id = 1"),
        [
            ("train", 1, 1, 4, [[7], [0], [2], [1, 1, 1, 5, 6]]),
            ("validation", 1, None, 1, [[]]),
        ],
    )


def test_keep_unknown_maps_unknown_categories_to_out_of_vocabulary_id(
    spark, awkward_dir
):
    admissions_df, diagnoses_df, _ = StayExtract.from_parquet(spark, awkward_dir)
    encoded_df = visits.encode_visits(
        admissions_df,
        diagnoses_df,
        visits.build_code_map(diagnoses_df),
        keep_unknown=True,
    )
    assert_rows_equal(
        encoded_df.filter("hadm_id IN (7, 10)").select("feature_ids"), [([8],), ([8],)]
    )
