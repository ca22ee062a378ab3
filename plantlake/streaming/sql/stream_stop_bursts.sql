-- Runs of at least three stops that each start within 30 minutes of the one before.
WITH gaps AS (
    SELECT
        *,
        date_debut > lag(date_debut) OVER (PARTITION BY machine ORDER BY date_debut)
            + INTERVAL 30 MINUTE AS after_gap
    FROM stg_arrets
    WHERE machine <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY machine ORDER BY date_debut) AS burst
    FROM gaps
)
SELECT
    machine,
    min(date_debut) AS first_start,
    max(date_debut) AS last_start,
    count(*) AS n_stops,
    ifnull(sum(duree_min), 0)::DECIMAL(20, 2) AS stop_min
FROM numbered
GROUP BY machine, burst
HAVING n_stops >= 3
