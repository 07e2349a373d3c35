"""DuckDB SQL equivalents of the `mortality` queries that do not require a model."""

STAY_TABLES = """WITH
coded AS (
    SELECT split_name, hadm_id, if(icd9_code LIKE 'E%', icd9_code[1:4], icd9_code[1:3]) AS category
    FROM diagnoses_icd WHERE icd9_code <> ''),
code_map AS (
    SELECT category, (row_number() OVER (ORDER BY category) - 1)::int AS feature_id
    FROM (SELECT DISTINCT category FROM coded WHERE split_name = 'train')),
stays AS (
    SELECT split_name, hadm_id, subject_id, admittime,
        coalesce(list(feature_id ORDER BY feature_id) FILTER (feature_id IS NOT NULL), []) AS feature_ids
    FROM coded LEFT JOIN code_map USING (category) LEFT JOIN admissions USING (split_name, hadm_id)
    GROUP BY 1, 2, 3, 4),
indexed AS (
    SELECT *, (row_number() OVER in_order - 1)::int AS visit_index FROM stays WHERE subject_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY split_name, subject_id ORDER BY admittime NULLS LAST, hadm_id)),
sequences AS (
    SELECT split_name, subject_id, mortality AS label, count(*)::int AS n_visits,
        list(feature_ids ORDER BY visit_index) AS visits
    FROM indexed LEFT JOIN mortality_labels USING (split_name, subject_id) GROUP BY 1, 2, 3),
matrix AS (
    SELECT split_name, subject_id, visit_index, feature_id, count(*) AS n_codes
    FROM (SELECT *, unnest(feature_ids) AS feature_id FROM indexed) GROUP BY ALL)
"""

CODE_MAP = f"{STAY_TABLES} FROM code_map"
VISIT_CODE_LISTS = f"{STAY_TABLES} FROM stays"
VISIT_SEQUENCES = f"{STAY_TABLES} FROM sequences"
ORDERED_VISITS = f"{STAY_TABLES} SELECT split_name, subject_id, visit_index, hadm_id, feature_ids FROM indexed"
VISIT_MATRIX = f"{STAY_TABLES} FROM matrix"

CATEGORY_COVERAGE = f"""{STAY_TABLES}
SELECT split_name, category, feature_id, count(*) AS n_diagnoses, count(DISTINCT hadm_id) AS n_stays
FROM coded LEFT JOIN code_map USING (category) GROUP BY ALL"""

PADDED_BATCHES = f"""{STAY_TABLES}
SELECT split_name, batch_id, (row_number() OVER (batch ORDER BY n_visits DESC, subject_id) - 1)::int AS slot,
    subject_id, label, n_visits AS seq_length, list_resize(visits, max(n_visits) OVER batch, []::int[]) AS padded_visits
FROM (SELECT *, (row_number() OVER (PARTITION BY split_name ORDER BY subject_id) - 1) // 32 AS batch_id FROM sequences)
WINDOW batch AS (PARTITION BY split_name, batch_id)"""

CODE_COUNTS = f"""{STAY_TABLES}
SELECT split_name, subject_id, label, n_visits, (SELECT count(*)::int FROM code_map) AS n_features,
    coalesce(ids, []) AS feature_ids, coalesce(counts, []) AS code_counts
FROM sequences LEFT JOIN (
    SELECT split_name, subject_id, list(feature_id ORDER BY feature_id) AS ids, list(n ORDER BY feature_id) AS counts
    FROM (SELECT split_name, subject_id, feature_id, sum(n_codes)::bigint AS n FROM matrix GROUP BY ALL) GROUP BY 1, 2
) USING (split_name, subject_id)"""

SPLIT_CHECKS = """
SELECT split_name,
    (SELECT count(*) FROM admissions WHERE split_name = s.split_name) AS n_admissions,
    (SELECT count(DISTINCT subject_id) FROM admissions WHERE split_name = s.split_name) AS n_subjects,
    (SELECT count(*) FROM diagnoses_icd WHERE split_name = s.split_name) AS n_diagnoses,
    (SELECT count(*) FROM diagnoses_icd
        WHERE split_name = s.split_name AND coalesce(icd9_code, '') = '') AS n_missing_codes,
    (SELECT count(*) FROM diagnoses_icd ANTI JOIN admissions USING (split_name, hadm_id)
        WHERE split_name = s.split_name) AS n_orphan_diagnoses,
    (SELECT count(DISTINCT subject_id)
        FROM admissions ANTI JOIN (FROM mortality_labels WHERE mortality IN (0, 1)) USING (split_name, subject_id)
        WHERE split_name = s.split_name) AS n_unlabelled,
    (SELECT count(DISTINCT subject_id) FROM admissions JOIN mortality_labels USING (split_name, subject_id)
        WHERE split_name = s.split_name AND mortality = 1) AS n_deaths,
    (SELECT count(DISTINCT subject_id) FROM admissions a JOIN admissions b USING (subject_id)
        WHERE a.split_name = s.split_name AND b.split_name <> a.split_name) AS n_shared_subjects
FROM (VALUES ('train'), ('validation'), ('test')) s(split_name)"""
