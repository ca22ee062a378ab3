-- Mean time to repair and between failures.
WITH failures AS (
    SELECT
        machine,
        epoch(ended - began) / 60 AS down,
        epoch(began - lag(ended) OVER (PARTITION BY machine ORDER BY began)) / 60 AS up
    FROM stop_episodes
    WHERE unplanned_only
)
SELECT
    machine, count(*) AS n_failures, sum(down) AS down_min, max(down) AS longest_min,
    avg(down) AS mttr_min, avg(up) AS mtbf_min
FROM failures
GROUP BY machine
