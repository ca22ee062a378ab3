-- Finished orders against their plan, at four grains.
SELECT
    CASE grouping(month_start, atelier, machine)
        WHEN 0 THEN 'machine' WHEN 1 THEN 'atelier' WHEN 3 THEN 'month' ELSE 'total'
    END AS grain,
    month_start, atelier, machine,
    count(*) AS n_orders,
    count(*) FILTER (qte_produite >= qte_prevue) AS n_met,
    sum(qte_prevue)::BIGINT AS planned,
    sum(qte_produite)::BIGINT AS produced,
    sum(ifnull(qte_rebut, 0))::BIGINT AS scrapped,
    100 * produced / planned AS attainment_pct,
    100 * scrapped / nullif(produced, 0) AS scrap_pct
FROM (SELECT *, date_trunc('month', date_debut)::DATE AS month_start FROM stg_realisations)
WHERE date_fin IS NOT NULL AND qte_prevue > 0 AND qte_produite IS NOT NULL
GROUP BY ROLLUP (month_start, atelier, machine)
HAVING n_orders > 0
