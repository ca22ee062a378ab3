-- Each order with its product code and its last loaded reading.
SELECT
    code_of, atelier, machine, produit, produit_code,
    date_debut, date_fin, qte_prevue, o.qte_produite, qte_rebut, statut,
    COLUMNS('_pct$')
FROM coded_orders o
LEFT JOIN (
    SELECT * FROM stg_cadences QUALIFY source_id = max(source_id) OVER (PARTITION BY code_of)
) USING (code_of)
