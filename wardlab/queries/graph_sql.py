"""DuckDB reference queries for `graph`. Random walks run the full 100 iterations over all edges."""


def _parse_integer_sql(column: str, data_type: str = "bigint") -> str:
    return f"if(regexp_full_match({column}, '[+-]?[0-9]+'), try_cast({column} AS {data_type}), NULL)"


GRAPH_TABLES = f"""WITH RECURSIVE
patients AS (
    FROM (SELECT {_parse_integer_sql("subject_id")} AS patient_id, sex, dob, coalesce(dod, '') AS dod FROM graph_patients)
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY dod DESC, dob DESC NULLS LAST, sex DESC NULLS LAST) = 1),
typed_events AS (
    FROM (
        SELECT {_parse_integer_sql("subject_id")} AS subject_id,
            CASE source_file WHEN 'DIAGNOSTIC' THEN 'dx' WHEN 'LAB' THEN 'lab' ELSE 'med' END AS kind,
            {_parse_integer_sql("event_date")} AS event_date, event_name,
            if(source_file = 'LAB', lab_value, NULL) AS lab_value,
            if(source_file = 'DIAGNOSTIC', {_parse_integer_sql("dx_sequence", "int")}, NULL) AS dx_sequence
        FROM graph_events)
    WHERE subject_id IS NOT NULL AND event_name <> '' AND (kind <> 'lab' OR lab_value <> '')),
latest AS MATERIALIZED (
    SELECT subject_id, kind, event_name, event_date, lab_value, dx_sequence FROM typed_events
    QUALIFY row_number() OVER (
        PARTITION BY subject_id, kind, event_name
        ORDER BY event_date DESC NULLS LAST, lab_value DESC NULLS LAST, dx_sequence DESC NULLS LAST) = 1),
subjects AS (
    SELECT patient_id AS vertex_id, 'patient' AS kind, NULL::varchar AS concept_name, sex, dob, dod FROM patients
    UNION
    SELECT subject_id, 'unknown', NULL, NULL, NULL, NULL FROM latest ANTI JOIN patients ON subject_id = patient_id),
concepts AS (
    SELECT (SELECT max(vertex_id) FROM subjects) + row_number() OVER (ORDER BY kind, event_name) AS vertex_id, *
    FROM (SELECT DISTINCT kind, event_name FROM latest)),
vertices AS (FROM subjects UNION ALL SELECT *, NULL, NULL, NULL FROM concepts),
edges AS MATERIALIZED (
    SELECT subject_id AS src, vertex_id AS dst, latest.* FROM latest JOIN concepts USING (kind, event_name)
    UNION ALL SELECT vertex_id, subject_id, latest.* FROM latest JOIN concepts USING (kind, event_name)),
degrees AS (
    SELECT vertex_id, vertices.kind, concept_name, count(src) AS out_degree
    FROM vertices LEFT JOIN edges ON src = vertex_id GROUP BY ALL),
transitions AS MATERIALIZED (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS chance FROM edges)
"""

GRAPH_PATIENTS = f"{GRAPH_TABLES} FROM patients"
GRAPH_EVENTS = f"{GRAPH_TABLES} FROM typed_events"
LATEST_EVENTS = f"{GRAPH_TABLES} FROM latest"
VERTICES = f"{GRAPH_TABLES} FROM vertices"
EDGES = f"{GRAPH_TABLES} SELECT src, dst, kind, subject_id, event_name, event_date, lab_value, dx_sequence FROM edges"
VERTEX_DEGREES = f"{GRAPH_TABLES} FROM degrees"

PATIENT_NEIGHBORS = f"""{GRAPH_TABLES}
SELECT patient_id, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS neighbor_ids
FROM patients LEFT JOIN edges ON src = patient_id GROUP BY patient_id"""

MESSAGE_SUMS = f"""{GRAPH_TABLES}
SELECT vertex_id, kind, coalesce(sum(chance), 0) AS message_sum
FROM vertices LEFT JOIN transitions ON dst = vertex_id GROUP BY vertex_id, kind"""


def _walk_tables_sql(sources_sql: str) -> str:
    return f"""{GRAPH_TABLES},
sources(source_id) AS MATERIALIZED ({sources_sql}),
walk(iteration, source_id, vertex_id, score) AS (
    SELECT 0, source_id, vertex_id, 1::double FROM sources JOIN subjects ON vertex_id = source_id
    UNION ALL
    SELECT iteration + 1, source_id, dst, sum(part) FROM (
        SELECT iteration, source_id, dst, 0.85 * score * chance AS part FROM walk JOIN transitions ON src = vertex_id
        UNION ALL SELECT iteration, source_id, source_id, 0.15 FROM walk WHERE vertex_id = source_id)
    WHERE iteration < 100 GROUP BY iteration, source_id, dst),
scores AS (
    SELECT source_id, vertex_id, kind, coalesce(score, 0) AS score
    FROM (SELECT unnest((SELECT list(source_id) FROM sources)) AS source_id, * FROM vertices)
    LEFT JOIN (FROM walk WHERE iteration = 100) USING (source_id, vertex_id)),
closest AS (
    SELECT source_id,
        row_number() OVER (PARTITION BY source_id ORDER BY printf('%.8e', score)::double DESC, vertex_id)::int AS place,
        vertex_id AS patient_id, score
    FROM scores WHERE kind = 'patient' AND vertex_id <> source_id QUALIFY place <= 10)
"""


_TOP_DEGREE_PATIENTS = "SELECT vertex_id FROM degrees WHERE kind = 'patient' ORDER BY out_degree DESC, vertex_id LIMIT 20"

WALK_SCORES = (
    f"{_walk_tables_sql('SELECT 9::bigint')} SELECT vertex_id, kind, score FROM scores"
)
CLOSEST_BY_WALK = f"{_walk_tables_sql('SELECT 9::bigint')} SELECT place, patient_id, score FROM closest"
CLOSEST_TO_TOP_DEGREE = f"{_walk_tables_sql(_TOP_DEGREE_PATIENTS)} FROM closest"

WALK_FROM_DECEASED = f"""{GRAPH_TABLES},
shares AS MATERIALIZED (SELECT patient_id AS vertex_id, 1 / count(*) OVER () AS share FROM patients WHERE dod <> ''),
walk(iteration, vertex_id, score) AS (
    SELECT 0, vertex_id, share FROM shares
    UNION ALL
    SELECT iteration + 1, dst, sum(part) FROM (
        SELECT iteration, dst, 0.85 * score * chance AS part FROM walk JOIN transitions ON src = vertex_id
        UNION ALL SELECT iteration, vertex_id, 0.15 * share FROM walk JOIN shares USING (vertex_id))
    WHERE iteration < 100 GROUP BY iteration, dst)
SELECT vertex_id, kind, coalesce(score, 0) AS score
FROM vertices LEFT JOIN (FROM walk WHERE iteration = 100) USING (vertex_id)"""
