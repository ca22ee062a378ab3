-- Rows by the whole days between their event and their load.
SELECT
    source_table,
    greatest(date_diff('day', happened::DATE, _ingested_at::DATE), 0)::INTEGER AS days_late,
    count(*) AS n_rows,
    100 * sum(count(*)) OVER (PARTITION BY source_table ORDER BY days_late)
        / sum(count(*)) OVER (PARTITION BY source_table) AS loaded_pct
FROM (SELECT *, coalesce(date_debut, date_saisie, date_rapport) AS happened FROM bronze_rows)
WHERE happened IS NOT NULL
GROUP BY source_table, days_late
