-- Each order's quantities against those of the other sheets.
WITH declared AS (
    SELECT code_of, sum(quantite)::BIGINT AS declared_rebut FROM stg_rebuts GROUP BY ALL
),
last_reading AS (
    SELECT code_of, last(qte_produite ORDER BY source_id) AS cadence_prod
    FROM stg_cadences
    GROUP BY ALL
),
last_report AS (
    SELECT
        code_of,
        last(cumul_prod ORDER BY date_rapport NULLS FIRST, _id) AS progress_prod,
        last(cumul_rebut ORDER BY date_rapport NULLS FIRST, _id) AS progress_rebut
    FROM valid_progress
    GROUP BY ALL
)
SELECT
    code_of, qte_produite, qte_rebut, declared_rebut, cadence_prod, progress_prod, progress_rebut,
    list_sort(list_distinct([
        if(declared_rebut <> qte_rebut, 'declared_rebut', NULL),
        if(cadence_prod <> qte_produite, 'cadence_prod', NULL),
        if(progress_prod <> qte_produite, 'progress_prod', NULL),
        if(progress_rebut <> qte_rebut, 'progress_rebut', NULL)
    ])) AS mismatches
FROM stg_realisations
LEFT JOIN declared USING (code_of)
LEFT JOIN last_reading USING (code_of)
LEFT JOIN last_report USING (code_of)
