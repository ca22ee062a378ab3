-- Running totals of each order's distinct reports, against the terminal's counters.
SELECT
    source_id, code_of, date_rapport,
    (sum(ifnull(qte_produite, 0)) OVER so_far)::BIGINT AS expected_prod,
    (sum(ifnull(qte_rebut, 0)) OVER so_far)::BIGINT AS expected_rebut,
    cumul_prod - expected_prod AS prod_gap,
    cumul_rebut - expected_rebut AS rebut_gap,
    ifnull(cumul_prod < lag(cumul_prod) OVER so_far, false) AS went_backwards
FROM (SELECT * EXCLUDE (_id), min(_id) AS source_id FROM valid_progress GROUP BY ALL)
WHERE date_rapport IS NOT NULL
WINDOW so_far AS (PARTITION BY code_of ORDER BY date_rapport, source_id)
