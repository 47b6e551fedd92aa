"""Plain DuckDB statements of what two of the queries compute, with no regard for scale. The tests compare them."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS text_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
lengths AS (SELECT DISTINCT least(len(words), 13) AS n FROM texts WHERE is_item AND len(words) > 0),
places AS (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (
        SELECT text_no, is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS start
        FROM texts
    )
),
stretches AS (
    SELECT is_item, id, n, start, ahead[1:n] AS passage
    FROM places JOIN lengths ON n <= len(ahead)
    WHERE NOT is_item OR n = least(n_words, 13)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT d.id AS doc_id, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS place
        FROM stretches AS d JOIN stretches AS b ON d.passage = b.passage
        WHERE b.is_item AND NOT d.is_item
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
"""

PAGE_ARCHIVE_SQL = """
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN original > page_id THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN original > page_id THEN original END AS refers_to,
    coalesce(
        replace(replace(replace(replace(nullif(url, ''), chr(13), '%0D'), chr(10), '%0A'), chr(9), '%09'), ' ', '%20'),
        'about:blank'
    ) AS url
FROM (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        CASE WHEN strlen(html) >= 1000 THEN max(page_id) OVER (PARTITION BY html) END AS original
    FROM pages
)
"""
