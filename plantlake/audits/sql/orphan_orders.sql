-- The order codes that valid rows name but that have no valid snapshot.
WITH mentions AS (
    SELECT code_of, 'stop' AS kind, duree_min FROM stg_arrets
    UNION ALL BY NAME SELECT code_of, 'scrap' AS kind, quantite FROM stg_rebuts
    UNION ALL BY NAME SELECT code_of, 'reading' AS kind FROM stg_cadences
    UNION ALL BY NAME SELECT code_of, 'report' AS kind FROM valid_progress
)
SELECT
    code_of,
    CASE
        WHEN code_of IN (SELECT trim(r.code_of, ' ') FROM raw_excel_realisations r)
        THEN 'quarantined' ELSE 'never_seen'
    END AS cause,
    count(*) FILTER (kind = 'stop') AS n_stops,
    count(*) FILTER (kind = 'scrap') AS n_scrap,
    count(*) FILTER (kind = 'reading') AS n_readings,
    count(*) FILTER (kind = 'report') AS n_reports,
    ifnull(sum(duree_min), 0)::DECIMAL(20, 2) AS stop_min,
    ifnull(sum(quantite), 0)::BIGINT AS scrap_qty
FROM mentions ANTI JOIN stg_realisations USING (code_of)
GROUP BY code_of
