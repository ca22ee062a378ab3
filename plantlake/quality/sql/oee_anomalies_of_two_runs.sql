-- The OEE anomalies, without their wording, of a run at the cutoff and of a laxer one afterwards.
WITH runs (dag_run_id, loaded_before, low, high) AS (
    VALUES ('run_1', TIMESTAMP '2026-04-01', 80, 100), ('run_2', TIMESTAMP 'infinity', 70, 110)
)
SELECT
    dag_run_id,
    _id AS source_row_id,
    CASE
        WHEN trs_pct > 150 THEN 'QC003'
        WHEN trs_pct < 0 THEN 'QC003B'
        WHEN trs_pct < low THEN 'QC003C'
        ELSE 'QC003D'
    END AS rule_code,
    if(trs_pct BETWEEN 0 AND 150, 'INFO', 'CRITICAL') AS severity
FROM raw_excel_cadences JOIN runs ON _ingested_at < loaded_before
WHERE trs_pct NOT BETWEEN low AND high
