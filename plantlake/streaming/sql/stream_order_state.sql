-- Each order's most advanced snapshot, and how many valid ones it has.
SELECT
    code_of, source_id, machine, produit, date_debut, date_fin,
    qte_prevue, qte_produite, qte_rebut, statut,
    (SELECT count(*) FROM checked_orders c WHERE is_valid AND trim(c.code_of, ' ') = o.code_of)
        AS n_snapshots
FROM stg_realisations o
