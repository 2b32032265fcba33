"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
originals AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id)
        AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM originals
"""

DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 1, least(len(words), 1) + 1))
    ]) AS shingles
    FROM texts
),
holdings AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM holdings a JOIN holdings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept,
    component_size
FROM sets JOIN (
    SELECT doc_id, min(other) AS component_id, count(*) AS component_size FROM reached GROUP BY ALL
) USING (doc_id)
"""
