-- Downtime and scrap totals of every order code that has either.
SELECT
    code_of,
    ifnull(len(minutes), 0) AS nb_arrets,
    ifnull(list_sum(minutes), 0)::DECIMAL(20, 2) AS duree_arrets_totale_min,
    ifnull(len(list_filter(minutes, lambda m: m > 60)), 0) AS nb_arrets_longs,
    ifnull(len(pieces), 0) AS nb_lignes_rebut,
    ifnull(list_sum(pieces), 0)::BIGINT AS qte_rebut_declaree
FROM (SELECT code_of, list(duree_min) AS minutes FROM stg_arrets GROUP BY code_of)
FULL JOIN (SELECT code_of, list(quantite) AS pieces FROM stg_rebuts GROUP BY code_of)
    USING (code_of)
