-- The valid stops and scrap entries that repeat an earlier one, totalled per order code.
WITH extra AS (
    SELECT code_of, 'stop' AS kind, duree_min, NULL AS quantite
    FROM stg_arrets
    QUALIFY source_id > min(source_id) OVER (
        PARTITION BY code_of, machine, type_arret, motif, date_debut, date_fin, duree_min
    )
    UNION ALL
    SELECT code_of, 'scrap', NULL, quantite
    FROM stg_rebuts
    QUALIFY source_id > min(source_id) OVER (
        PARTITION BY code_of, motif, composant_cible, quantite, date_saisie
    )
)
SELECT
    code_of,
    count(*) FILTER (kind = 'stop') AS extra_stops,
    ifnull(sum(duree_min), 0)::DECIMAL(20, 2) AS extra_stop_min,
    count(*) FILTER (kind = 'scrap') AS extra_scrap_entries,
    ifnull(sum(quantite), 0)::BIGINT AS extra_scrap_qty
FROM extra
GROUP BY code_of
