-- The feature table as built from the fully refreshed fact, and from the incrementally loaded one.
WITH facts AS (
    SELECT 'full' AS refresh, * FROM fact_production
    UNION ALL
    SELECT 'incremental', * EXCLUDE (load_no) FROM fact_production_incremental
)
SELECT
    refresh, production_key, code_of, machine, atelier, libelle AS produit, date_debut, date_fin,
    (epoch_us(date_fin) - epoch_us(date_debut)) / 6e7 AS duree_of_min,
    qte_prevue, qte_produite, qte_rebut,
    COLUMNS('_pct$'),
    ifnull(l.nb_arrets, 0) AS nb_arrets,
    ifnull(l.duree_arrets_totale_min, 0) AS duree_arrets_totale_min,
    ifnull(l.nb_arrets_longs, 0) AS nb_arrets_longs,
    ifnull(l.nb_lignes_rebut, 0) AS nb_lignes_rebut,
    ifnull(l.qte_rebut_declaree, 0) AS qte_rebut_declaree,
    CASE WHEN qte_produite > 0 THEN
        (20000 * abs(qte_rebut::BIGINT) + qte_produite) // (2 * qte_produite::BIGINT)
        * sign(qte_rebut) * 0.01
    END::DECIMAL(18, 2) AS taux_rebut_pct
FROM facts
LEFT JOIN order_losses l USING (code_of)
LEFT JOIN dim_machine USING (machine_key)
LEFT JOIN dim_produit USING (produit_key)
