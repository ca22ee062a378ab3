-- The most advanced valid snapshot of each order.
SELECT DISTINCT ON (trim(o.code_of, ' '))
    _id AS source_id,
    trim(o.code_of, ' ') AS code_of, trim(o.atelier, ' ') AS atelier,
    trim(o.machine, ' ') AS machine, trim(o.produit, ' ') AS produit,
    date_debut, date_fin, qte_prevue, qte_produite, qte_rebut,
    trim(o.statut, ' ') AS statut,
    100.00 AS quality_score,
    timezone('UTC', run_time) AS validated_at
FROM checked_orders o
WHERE is_valid
ORDER BY trim(o.code_of, ' '), date_fin DESC NULLS LAST, qte_produite DESC NULLS FIRST, _id DESC
