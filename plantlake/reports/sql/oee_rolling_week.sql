-- Every day of a workshop against its rated orders of that day and the six before.
WITH rated AS (
    SELECT atelier, date_debut::DATE AS started, trs_pct
    FROM int_production_cadence
    WHERE trs_pct IS NOT NULL
),
days AS (
    SELECT
        atelier,
        unnest(generate_series(min(started), max(started), INTERVAL 1 DAY))::DATE AS jour
    FROM rated
    GROUP BY atelier
)
SELECT
    days.atelier,
    jour,
    count(*) FILTER (started = jour) AS n_orders,
    avg(trs_pct) FILTER (started = jour) AS trs_day,
    count(trs_pct) AS n_orders_7d,
    avg(trs_pct) AS trs_7d
FROM days LEFT JOIN rated ON rated.atelier = days.atelier AND started BETWEEN jour - 6 AND jour
GROUP BY ALL
