"""Independent DuckDB reference implementations of corpus queries, over views of the same tables."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 3, 1) + 1),
        lambda i: array_to_string(w[i:i + 3], ' '))) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""

BENCHMARK_LEAKS_SQL = r"""
WITH words AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS w
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), widths AS (
    SELECT DISTINCT least(len(w), 5) AS width FROM words WHERE is_item AND len(w) > 0
), shingles AS (
    SELECT DISTINCT is_item, id, unnest(list_transform(
        range(1, len(w) - width + 2),
        lambda i: array_to_string(w[i:i + width - 1], ' '))) AS shingle
    FROM words, widths WHERE NOT is_item OR width = least(len(w), 5)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n FROM shingles WHERE is_item
), held AS (
    SELECT id AS doc_id, item_id, count(*) / n AS share
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, n HAVING 100 * count(*) >= 80 * n OR count(*) >= 9
)
SELECT doc_id, count(share) > 0 AS contaminated,
    coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
    coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN held USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id,
        payload_bytes >= 1000 AND page_id < last_id AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, last_id, NULL) AS refers_to
FROM payloads
"""
