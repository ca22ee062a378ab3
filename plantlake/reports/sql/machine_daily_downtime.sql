-- The part of each day that a machine's merged stops cover.
WITH days AS (
    SELECT *, unnest(generate_series(began::DATE, ended::DATE, INTERVAL 1 DAY)) AS midnight
    FROM stop_episodes
),
pieces AS (
    SELECT
        *,
        epoch(least(ended, midnight + INTERVAL 1 DAY) - greatest(began, midnight)) / 60 AS minutes
    FROM days
)
SELECT
    machine,
    midnight::DATE AS jour,
    sum(if(unplanned_only, 0, minutes)) AS down_min,
    sum(if(unplanned_only, minutes, 0)) AS unplanned_min
FROM pieces
WHERE minutes > 0
GROUP BY ALL
