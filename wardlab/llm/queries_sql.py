"""DuckDB SQL reference implementations of some reports in `queries`, run on views named after the input tables."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

EXACT_COPIES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER by_precedence AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER by_precedence = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW by_precedence AS (PARTITION BY content ORDER BY n_points DESC, doc_id)
"""

REPEATED_LINES = """
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> ''),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split),
filled AS (SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines WHERE content <> ''),
windows AS (
    SELECT doc_id, number, list(content) OVER three AS contents, list(number) OVER three AS numbers
    FROM filled
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
later AS (
    SELECT doc_id, numbers FROM windows WHERE len(numbers) = 3
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, number) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(numbers) AS number FROM later),
judged AS (
    SELECT lines.*, own.number IS NOT NULL AS goes, above.number IS NOT NULL AS above_goes
    FROM lines
    LEFT JOIN removed own ON own.doc_id = lines.doc_id AND own.number = lines.number
    LEFT JOIN removed above ON above.doc_id = lines.doc_id AND above.number = lines.number - 1
)
SELECT doc_id, count(number) AS n_lines, count(*) FILTER (goes) AS n_removed,
    count(*) FILTER (goes AND NOT above_goes) AS n_spans,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
item_starts AS (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items WHERE width > 0),
item_windows AS (SELECT item, array_to_string(words[start : start + width - 1], ' ') AS passage FROM item_starts),
passages AS (
    SELECT doc_id, width,
        [array_to_string(words[start : start + width - 1], ' ') FOR start IN range(1, len(words) - width + 2)] AS own
    FROM docs, (SELECT DISTINCT width FROM item_starts)
),
doc_windows AS (SELECT doc_id, width, unnest(own) AS passage, generate_subscripts(own, 1) AS start FROM passages),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS word FROM doc_windows JOIN item_windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_COPY_CLASSES = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[start : start + 4], ' ') FOR start IN range(1, greatest(len(words) - 3, 2))]) AS own
    FROM docs WHERE len(words) > 0
),
shingles AS (SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, class_id, count(partner) AS n_links, doc_id = class_id AS kept
FROM (SELECT doc_id, min(origin) AS class_id FROM reached GROUP BY doc_id) LEFT JOIN links USING (doc_id)
GROUP BY doc_id, class_id
"""


def _assign_clusters_sql(number: int) -> str:
    return f"""assigned{number} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::bigint AS distance
    FROM cells JOIN centroids{number} USING (axis) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""


def _update_centroids_sql(number: int) -> str:
    return f"""centroids{number + 1} AS MATERIALIZED (
    SELECT cluster, axis, coalesce(mean, c) AS c FROM centroids{number} LEFT JOIN (
        SELECT cluster, axis, floor(sum(x) / count(*))::bigint AS mean
        FROM cells JOIN assigned{number} USING (vec_id) GROUP BY ALL) USING (cluster, axis))"""


_KMEANS_ITERATION_CTES = ",\n".join(
    step(i) for i in range(10) for step in (_assign_clusters_sql, _update_centroids_sql)
)

NEAREST_CENTROIDS = f"""
WITH kept AS (FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
cells AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS axis, floor(1024 * unnest(embedding)::double)::bigint AS x FROM kept),
starts AS (SELECT vec_id, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::int AS cluster FROM kept),
centroids0 AS MATERIALIZED (SELECT cluster, axis, x AS c FROM cells JOIN starts USING (vec_id) WHERE cluster < 8),
{_KMEANS_ITERATION_CTES},
{_assign_clusters_sql(10)},
digests AS (SELECT cluster, sha256(string_agg(c, ',' ORDER BY axis)) AS centroid_sha256 FROM centroids10 GROUP BY 1)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::bigint AS cluster_inertia,
    (sum(distance) OVER ())::bigint AS inertia, centroid_sha256
FROM assigned10 JOIN digests USING (cluster)
"""
