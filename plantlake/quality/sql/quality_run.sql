-- The run log. The rate is rounded half up in whole hundredths of a percent.
SELECT
    'run_1' AS dag_run_id,
    source_table,
    count(*) AS rows_checked,
    count(*) FILTER (is_valid) AS rows_valid,
    count(*) FILTER (severity_max = 'WARNING') AS rows_warning,
    count(*) FILTER (severity_max = 'CRITICAL') AS rows_critical,
    rows_warning + rows_critical AS rows_quarantined,
    ((20000 * rows_valid + rows_checked) // (2 * rows_checked) * 0.01)::DECIMAL(5, 2)
        AS quality_rate_pct
FROM row_verdicts
GROUP BY source_table
