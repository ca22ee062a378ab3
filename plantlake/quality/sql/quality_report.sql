-- The tables of a run from worst to best, then their total.
WITH lines AS (
    SELECT
        coalesce(source_table, 'TOTAL') AS name,
        count(*) AS rows_checked,
        count(*) FILTER (is_valid) AS rows_valid,
        coalesce((20000 * rows_valid + rows_checked) // nullif(2 * rows_checked, 0), 0) * 0.01
            AS rate
    FROM row_verdicts
    GROUP BY ROLLUP (source_table)
)
SELECT
    name AS source_table,
    row_number() OVER (ORDER BY name = 'TOTAL', rate, name)::INTEGER AS line_no,
    rows_checked,
    rows_valid,
    rows_checked - rows_valid AS rows_quarantined,
    rate::DECIMAL(5, 2) AS quality_rate_pct,
    rate < 90 AS below_threshold
FROM lines
