"""DuckDB SQL equivalents of the exact `similarity` queries, using brute-force pairwise comparison on small datasets."""

from wardlab.queries.graph_sql import GRAPH_TABLES

_PAIR_TABLES = f"""{GRAPH_TABLES},
sizes AS (
    SELECT patient_id, count(subject_id) AS size FROM patients LEFT JOIN latest ON subject_id = patient_id GROUP BY 1),
overlaps_by_pair AS (
    SELECT a.subject_id AS id1, b.subject_id AS id2, count(*) AS shared
    FROM latest a JOIN latest b USING (kind, event_name) GROUP BY ALL),
pairs AS (
    SELECT a.patient_id AS id1, b.patient_id AS id2, coalesce(shared / (a.size + b.size - shared), 0) AS similarity
    FROM sizes a JOIN sizes b ON a.patient_id <> b.patient_id
    LEFT JOIN overlaps_by_pair o ON o.id1 = a.patient_id AND o.id2 = b.patient_id)
"""

ALL_PAIRS = f"{_PAIR_TABLES} FROM pairs WHERE id1 < id2"
SIMILAR_PAIRS = f"{_PAIR_TABLES} FROM pairs WHERE id1 < id2 AND similarity >= 0.5"

CLOSEST_BY_OVERLAP = f"""{_PAIR_TABLES}
SELECT row_number() OVER (ORDER BY similarity DESC, patient_id)::int AS place, * FROM (
    SELECT patient_id,
        coalesce(shared / (size + (SELECT count(*) FROM latest WHERE subject_id = 9) - shared), 0) AS similarity
    FROM sizes LEFT JOIN (FROM overlaps_by_pair WHERE id1 = 9) ON id2 = patient_id WHERE patient_id <> 9)
QUALIFY place <= 10"""

NEAREST_PATIENTS = f"""{_PAIR_TABLES}
SELECT id1 AS patient_id, row_number() OVER (PARTITION BY id1 ORDER BY similarity DESC, id2)::int AS place,
    id2 AS neighbor_id, similarity
FROM pairs WHERE similarity > 0 QUALIFY place <= 10"""
