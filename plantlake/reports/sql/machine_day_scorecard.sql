-- Production, stops and scrap per machine and day.
WITH made AS (
    SELECT machine, date_debut::DATE AS jour, count(*) AS n, sum(qte_produite) AS pieces
    FROM stg_realisations
    GROUP BY ALL
),
stopped AS (
    SELECT
        machine, date_debut::DATE AS jour,
        count(*) AS n, count(*) FILTER (duree_min > 60) AS n_long, sum(duree_min) AS minutes
    FROM stg_arrets
    GROUP BY ALL
),
scrapped AS (
    SELECT machine, date_saisie::DATE AS jour, sum(quantite) AS pieces
    FROM stg_rebuts JOIN stg_realisations USING (code_of)
    WHERE date_saisie IS NOT NULL
    GROUP BY ALL
)
SELECT
    machine, jour, atelier,
    ifnull(made.n, 0) AS n_orders,
    ifnull(made.pieces, 0)::BIGINT AS produced,
    ifnull(stopped.n, 0) AS n_stops,
    ifnull(n_long, 0) AS n_long_stops,
    ifnull(minutes, 0)::DECIMAL(20, 2) AS stop_min,
    ifnull(scrapped.pieces, 0)::BIGINT AS scrap_qty
FROM made
FULL JOIN stopped USING (machine, jour)
FULL JOIN scrapped USING (machine, jour)
JOIN dim_machine USING (machine)
