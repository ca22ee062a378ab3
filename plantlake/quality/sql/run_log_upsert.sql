-- The run log after a first run and the retry of a second, which alone saw all rows.
WITH seen AS (
    SELECT 'run_1' AS dag_run_id, * FROM row_verdicts WHERE _ingested_at < TIMESTAMP '2026-04-01'
    UNION ALL
    SELECT 'run_2', * FROM row_verdicts
)
SELECT
    dag_run_id,
    source_table,
    count(*) AS rows_checked,
    count(*) FILTER (is_valid) AS rows_valid,
    count(*) FILTER (severity_max = 'WARNING') AS rows_warning,
    count(*) FILTER (severity_max = 'CRITICAL') AS rows_critical,
    rows_warning + rows_critical AS rows_quarantined,
    ((20000 * rows_valid + rows_checked) // (2 * rows_checked) * 0.01)::DECIMAL(5, 2)
        AS quality_rate_pct,
    sum(len(critical || warning || info))::BIGINT AS violations_logged
FROM seen
GROUP BY dag_run_id, source_table
