-- A breadth-first search from all heads at once.
WITH RECURSIVE reached (code_of, depth, head_code_of) USING KEY (code_of) AS (
    SELECT DISTINCT src, 0, src FROM order_links WHERE src NOT IN (SELECT dst FROM order_links)
    UNION ALL
    SELECT dst, min(depth) + 1, min(head_code_of)
    FROM reached JOIN order_links ON src = code_of
    WHERE dst NOT IN (SELECT code_of FROM recurring.reached)
    GROUP BY dst
)
SELECT *
FROM (SELECT src AS code_of FROM order_links UNION SELECT dst FROM order_links)
LEFT JOIN reached USING (code_of)
