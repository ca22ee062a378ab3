-- Each workshop's stop reasons by lost minutes.
WITH reasons AS (
    SELECT
        ifnull(m.atelier, 'NON_RENSEIGNE') AS atelier, type_arret, motif, est_planifie,
        count(*) AS n_stops,
        ifnull(sum(duree_min), 0)::DECIMAL(20, 2) AS total_min
    FROM stg_arrets
    JOIN dim_motif_arret USING (type_arret, motif)
    LEFT JOIN dim_machine m USING (machine)
    GROUP BY ALL
)
SELECT
    *,
    (row_number() OVER ranked)::INTEGER AS reason_rank,
    100 * total_min::DOUBLE / nullif(sum(total_min) OVER workshop, 0) AS share_pct,
    100 * (sum(total_min) OVER ranked)::DOUBLE / nullif(sum(total_min) OVER workshop, 0)
        AS cumulative_pct
FROM reasons
WINDOW
    workshop AS (PARTITION BY atelier),
    ranked AS (PARTITION BY atelier ORDER BY total_min DESC, type_arret, motif)
