"""DuckDB SQL equivalents of the `phenotyping` queries. Unlike the library, these define cohorts with set operations."""

from wardlab.operators import diabetes_rules as rules


def _parse_timestamp_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](18(00)?|(0\d|1[0-7])([0-5]\d)?))"
    offset_minutes = f"60 * coalesce(try_cast({column}[21:22] AS int), 0) + coalesce(try_cast({column}[23:24] AS int), 0)"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column}[1:4] <> '0000'
        THEN try_cast({column}[1:19] AS timestamp) - to_minutes(if({column}[20] = '-', -1, 1) * ({offset_minutes})) END"""


_PARSE_NUMBER_SQL = r"try_cast(regexp_extract(replace(numeric_result, ',', ''), '^-?(\d+(\.\d*)?|\.\d+)(E-?\d+)?') AS double)"

CLINIC_TABLES = f"""WITH
diagnostics AS (
    SELECT member_id AS patient_id, {_parse_timestamp_sql("encounter_datetime")} AS event_time, code
    FROM encounters JOIN encounter_dx USING (encounter_id)
    WHERE encounter_id <> '' AND member_id <> '' AND code <> ''),
labs AS (
    SELECT member_id AS patient_id, {_parse_timestamp_sql("date_resulted")} AS event_time,
        lower(result_name) AS test_name, {_PARSE_NUMBER_SQL} AS lab_value
    FROM lab_results WHERE member_id <> '' AND result_name <> '' AND isfinite(lab_value)),
medications AS (
    SELECT member_id AS patient_id, {_parse_timestamp_sql("order_date")} AS event_time, lower(drug_name) AS medicine
    FROM med_orders WHERE member_id <> '' AND drug_name <> ''),
abnormal AS (
    SELECT *, if(test_name LIKE '%a1c', 6, 110)::double AS threshold FROM labs
    WHERE test_name IN ('hba1c', 'hemoglobin a1c') AND lab_value >= 6
        OR test_name IN ('fasting glucose', 'fasting blood glucose', 'fasting plasma glucose') AND lab_value >= 110
        OR test_name IN ('glucose', 'glucose, serum') AND lab_value > 110),
everyone AS (
    SELECT patient_id FROM diagnostics UNION SELECT patient_id FROM labs UNION SELECT patient_id FROM medications),
type1_dx AS (SELECT DISTINCT patient_id FROM diagnostics WHERE regexp_full_match(code, '250[.][0-9][13]')),
type2_dx AS (SELECT DISTINCT patient_id FROM diagnostics WHERE regexp_full_match(code, '250[.](00|02|[2-9]2?)')),
related_dx AS (SELECT DISTINCT patient_id FROM diagnostics WHERE code LIKE '250.%' OR code IN {rules.RELATED_CODES}),
type1_med AS (
    SELECT patient_id, min(event_time) AS first_type1
    FROM medications WHERE medicine IN {rules.TYPE1_DRUGS} GROUP BY 1),
type2_med AS (
    SELECT patient_id, min(event_time) AS first_type2
    FROM medications WHERE medicine IN {rules.TYPE2_DRUGS} GROUP BY 1),
glucose_tested AS (SELECT DISTINCT patient_id FROM labs WHERE test_name LIKE '%glucose%'),
abnormal_lab AS (SELECT DISTINCT patient_id FROM abnormal),
candidates AS (FROM type2_dx EXCEPT FROM type1_dx),
cases AS (
    SELECT patient_id, 1 AS case_rule FROM candidates ANTI JOIN type1_med USING (patient_id)
    UNION ALL
    SELECT patient_id, 2 FROM candidates SEMI JOIN type1_med USING (patient_id) ANTI JOIN type2_med USING (patient_id)
    UNION ALL
    SELECT patient_id, 3 FROM candidates JOIN type1_med USING (patient_id) JOIN type2_med USING (patient_id)
    WHERE first_type2 < first_type1),
controls AS (FROM glucose_tested EXCEPT FROM abnormal_lab EXCEPT FROM related_dx),
phenotypes AS (
    SELECT patient_id, 1 AS label FROM cases
    UNION ALL SELECT patient_id, 2 FROM controls
    UNION ALL SELECT patient_id, 3 FROM (FROM everyone EXCEPT SELECT patient_id FROM cases EXCEPT FROM controls))
"""

DIAGNOSTICS = f"{CLINIC_TABLES} FROM diagnostics"
LABS = f"{CLINIC_TABLES} FROM labs"
MEDICATIONS = f"{CLINIC_TABLES} FROM medications"
ABNORMAL_LABS = f"{CLINIC_TABLES} FROM abnormal"
DIABETES_CASES = f"{CLINIC_TABLES} FROM cases"
DIABETES_CONTROLS = f"{CLINIC_TABLES} FROM controls"
PHENOTYPE_LABELS = f"{CLINIC_TABLES} FROM phenotypes"

ROW_STATUS_COUNTS = f"""
SELECT table_name, status, count(*) AS n_rows FROM (
    SELECT 'encounters' AS table_name, CASE
        WHEN coalesce(encounter_id, '') = '' OR coalesce(member_id, '') = '' THEN 'missing_id'
        WHEN {_parse_timestamp_sql("encounter_datetime")} IS NULL THEN 'bad_time' ELSE 'ok' END AS status
    FROM encounters
    UNION ALL SELECT 'encounter_dx', CASE
        WHEN coalesce(encounter_id, '') = '' THEN 'missing_id'
        WHEN coalesce(code, '') = '' THEN 'missing_name'
        WHEN encounter_id IN (SELECT encounter_id FROM encounters WHERE member_id <> '') THEN 'ok'
        ELSE 'no_encounter' END
    FROM encounter_dx
    UNION ALL SELECT 'med_orders', CASE
        WHEN coalesce(member_id, '') = '' THEN 'missing_id'
        WHEN coalesce(drug_name, '') = '' THEN 'missing_name'
        WHEN {_parse_timestamp_sql("order_date")} IS NULL THEN 'bad_time' ELSE 'ok' END
    FROM med_orders
    UNION ALL SELECT 'lab_results', CASE
        WHEN coalesce(member_id, '') = '' THEN 'missing_id'
        WHEN coalesce(result_name, '') = '' THEN 'missing_name'
        WHEN isfinite({_PARSE_NUMBER_SQL}) IS NOT TRUE THEN 'bad_number'
        WHEN {_parse_timestamp_sql("date_resulted")} IS NULL THEN 'bad_time' ELSE 'ok' END
    FROM lab_results)
GROUP BY ALL"""

ALL_PATIENTS = f"""{CLINIC_TABLES}
SELECT patient_id, count(code) AS n_diagnoses, count(test_name) AS n_labs, count(medicine) AS n_orders,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM (FROM diagnostics UNION ALL BY NAME FROM labs UNION ALL BY NAME FROM medications) GROUP BY 1"""

COHORT_FLAGS = f"""{CLINIC_TABLES}
SELECT patient_id,
    patient_id IN (SELECT patient_id FROM type1_dx) AS type1_dx,
    patient_id IN (SELECT patient_id FROM type2_dx) AS type2_dx,
    patient_id IN (SELECT patient_id FROM type1_med) AS type1_med,
    patient_id IN (SELECT patient_id FROM type2_med) AS type2_med
FROM everyone"""

FIRST_MEDICATION_TIMES = f"""{CLINIC_TABLES}
SELECT patient_id, first_type1, first_type2, (first_type2 < first_type1) IS TRUE AS type2_first
FROM type1_med FULL JOIN type2_med USING (patient_id)"""

GLUCOSE_SCREENING = f"""{CLINIC_TABLES}
SELECT patient_id, n_glucose_tests, coalesce(n, 0) AS n_abnormal, n IS NOT NULL AS abnormal
FROM (SELECT patient_id, count(*) AS n_glucose_tests FROM labs WHERE test_name LIKE '%glucose%' GROUP BY 1)
LEFT JOIN (SELECT patient_id, count(*) AS n FROM abnormal GROUP BY 1) USING (patient_id)"""

PHENOTYPE_FUNNEL = f"""{CLINIC_TABLES}
SELECT 'all' AS stage, count(*) AS n_patients FROM everyone
UNION ALL SELECT 'type2_dx', count(*) FROM type2_dx
UNION ALL SELECT 'no_type1_dx', count(*) FROM candidates
UNION ALL SELECT 'case_rule_1', count(*) FROM cases WHERE case_rule = 1
UNION ALL SELECT 'case_rule_2', count(*) FROM cases WHERE case_rule = 2
UNION ALL SELECT 'case_rule_3', count(*) FROM cases WHERE case_rule = 3
UNION ALL SELECT 'glucose_tested', count(*) FROM glucose_tested
UNION ALL SELECT 'no_abnormal_lab', count(*) FROM (FROM glucose_tested EXCEPT FROM abnormal_lab)
UNION ALL SELECT 'control', count(*) FROM controls
UNION ALL SELECT 'other', count(*) FROM phenotypes WHERE label = 3"""

_COHORTS = (
    "abnormal_lab",
    "glucose_tested",
    "type1_dx",
    "type1_med",
    "type2_dx",
    "type2_med",
)
COHORT_OVERLAP = CLINIC_TABLES + " UNION ALL ".join(
    f"""SELECT '{a}' AS cohort_a, '{b}' AS cohort_b, count(a.patient_id = b.patient_id) AS n_both,
        count(*) - count(b.patient_id) AS n_only_a, count(*) - count(a.patient_id) AS n_only_b, count(*) AS n_either
    FROM {a} a FULL JOIN {b} b ON a.patient_id = b.patient_id"""
    for a in _COHORTS
    for b in _COHORTS
    if a < b
)
