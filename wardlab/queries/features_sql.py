"""DuckDB reference queries for `features`, with missing features filled in as explicit zeros."""

from wardlab.queries.phenotyping_sql import CLINIC_TABLES

FEATURE_TABLES = f"""{CLINIC_TABLES},
features AS (
    SELECT patient_id, 'dx' AS domain, code AS feature, count(*)::double AS feature_value FROM diagnostics GROUP BY ALL
    UNION ALL SELECT patient_id, 'lab', test_name, favg(lab_value) FROM labs GROUP BY ALL
    UNION ALL SELECT patient_id, 'med', medicine, count(*) FROM medications GROUP BY ALL),
listed AS (
    FROM features SEMI JOIN filter_lists
    ON list_name = if(domain = 'dx', 'icd9', domain) || '_filter' AND lower(entry) = lower(feature)),
feature_sets AS (SELECT 'all' AS feature_set, * FROM features UNION ALL SELECT 'filtered', * FROM listed),
dictionary AS (
    SELECT feature_set, domain, feature,
        (row_number() OVER (PARTITION BY feature_set ORDER BY domain, feature) - 1)::int AS feature_index,
        count(*) AS n_patients
    FROM feature_sets GROUP BY 1, 2, 3),
cells AS (
    SELECT *, coalesce(feature_value, 0) AS x
    FROM (SELECT DISTINCT feature_set, patient_id FROM feature_sets) JOIN dictionary USING (feature_set)
    LEFT JOIN feature_sets USING (feature_set, patient_id, domain, feature))
"""

DIAGNOSIS_COUNTS = (
    f"{FEATURE_TABLES} SELECT * EXCLUDE (domain) FROM features WHERE domain = 'dx'"
)
MEDICATION_COUNTS = (
    f"{FEATURE_TABLES} SELECT * EXCLUDE (domain) FROM features WHERE domain = 'med'"
)
LAB_MEANS = (
    f"{FEATURE_TABLES} SELECT * EXCLUDE (domain) FROM features WHERE domain = 'lab'"
)
ALL_FEATURES = f"{FEATURE_TABLES} FROM features"
FILTERED_FEATURES = f"{FEATURE_TABLES} FROM listed"
FEATURE_DICTIONARY = f"{FEATURE_TABLES} FROM dictionary"

SPARSE_VECTORS = f"""{FEATURE_TABLES}
SELECT patient_id, (SELECT count(*)::int FROM dictionary WHERE feature_set = 'all') AS vector_size,
    list(feature_index ORDER BY feature_index) AS feature_indices,
    list(feature_value ORDER BY feature_index) AS feature_values
FROM features JOIN dictionary USING (domain, feature) WHERE feature_set = 'all' GROUP BY patient_id"""

SCALING_STATS = f"""{FEATURE_TABLES}
SELECT domain, feature, count(*) AS n_patients, count(feature_value) AS n_present,
    favg(x) AS feature_mean, coalesce(stddev_samp(x), 0) AS feature_std
FROM cells WHERE feature_set = 'all' GROUP BY domain, feature"""

STANDARDIZED_VECTORS = f"""{FEATURE_TABLES}
SELECT patient_id, list(x ORDER BY feature_index) AS raw_vector, list(z ORDER BY feature_index) AS scaled_vector
FROM (
    SELECT *, coalesce((x - favg(x) OVER same) / nullif(stddev_samp(x) OVER same, 0), 0) AS z
    FROM cells WHERE feature_set = 'filtered' WINDOW same AS (PARTITION BY feature_index))
GROUP BY patient_id"""

FEATURE_PROFILE = f"""{FEATURE_TABLES}
SELECT label, domain, feature, count(*) AS n_patients, count(*) / any_value(size) AS prevalence,
    favg(feature_value) AS mean_value
FROM features JOIN (SELECT *, count(*) OVER (PARTITION BY label) AS size FROM phenotypes) USING (patient_id)
GROUP BY label, domain, feature"""
