"""Reference implementations of selected corpus queries in plain DuckDB SQL.

These are used to validate the Spark jobs, and are written for readability rather than scale.
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), compared AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
           payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN first_id END AS refers_to
FROM compared
"""

_ALPHANUMERIC_WORDS = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS n
    FROM benchmark
), windows AS (
    SELECT item_id, n,
           unnest([array_to_string(words[i:i + n - 1], ' ')
                   FOR i IN generate_series(1, len(words) - n + 1)]) AS phrase
    FROM items
    WHERE n > 0
), docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_ALPHANUMERIC_WORDS} AS words
    FROM documents
), ahead AS (
    SELECT row_no, first_word, list(word) OVER next_ten AS words
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS first_word FROM docs)
    WINDOW next_ten AS (
        PARTITION BY row_no ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), places AS (
    SELECT row_no, first_word, n, array_to_string(words[:n], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT n FROM windows) ON n <= len(words)
), hit_words AS (
    SELECT row_no, item_id, unnest(range(first_word, first_word + n)) AS word_no
    FROM places JOIN windows USING (phrase, n)
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""
