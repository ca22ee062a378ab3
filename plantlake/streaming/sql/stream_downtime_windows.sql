-- Stops per machine and shift.
SELECT
    machine,
    time_bucket(INTERVAL 8 HOUR, date_debut, TIMESTAMP '2000-01-01 06:00') AS window_start,
    window_start + INTERVAL 8 HOUR AS window_end,
    count(*) AS n_stops,
    count(*) FILTER (duree_min > 60) AS n_long_stops,
    ifnull(sum(duree_min), 0)::DECIMAL(20, 2) AS stop_min
FROM stg_arrets
WHERE machine <> ''
GROUP BY machine, window_start
