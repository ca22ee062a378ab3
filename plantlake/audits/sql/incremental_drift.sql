-- The keys whose rows differ between the incremental and the full facts.
WITH sides AS (
    SELECT 'fact_production' AS model, production_key AS fact_key, * FROM fact_production
    UNION ALL BY NAME
    SELECT 'fact_production' AS model, production_key AS fact_key, *
    FROM fact_production_incremental
    UNION ALL BY NAME
    SELECT 'fact_arrets' AS model, arret_key AS fact_key, * FROM fact_arrets
    UNION ALL BY NAME
    SELECT 'fact_arrets' AS model, arret_key AS fact_key, * FROM fact_arrets_incremental
    UNION ALL BY NAME
    SELECT 'fact_rebuts' AS model, rebut_key AS fact_key, * FROM fact_rebuts
    UNION ALL BY NAME
    SELECT 'fact_rebuts' AS model, rebut_key AS fact_key, * FROM fact_rebuts_incremental
),
contents AS (
    SELECT model, fact_key, code_of, load_no, row(*COLUMNS(* EXCLUDE (load_no))) AS content
    FROM sides
)
SELECT
    model, fact_key, code_of,
    if(count(load_no) = 0, 'missing', 'stale') AS drift,
    count(load_no) AS rows_incremental,
    count(*) - count(load_no) AS rows_full
FROM contents
GROUP BY model, fact_key, code_of
HAVING list(content ORDER BY content) FILTER (load_no IS NULL)
    IS DISTINCT FROM list(content ORDER BY content) FILTER (load_no IS NOT NULL)
