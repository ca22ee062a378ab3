-- The rows that the ledger claims for each file and sheet, against those in Bronze.
WITH logged AS (
    SELECT filename, sheet_name, sum(rows_ingested)::BIGINT AS rows_logged
    FROM ingestion_log
    GROUP BY ALL
),
found AS (SELECT _source_file AS filename, sheet_name, count(*) AS n FROM bronze_rows GROUP BY ALL)
SELECT
    filename, sheet_name, rows_logged, ifnull(n, 0) AS rows_found,
    CASE sign(rows_found - rows_logged)
        WHEN 1 THEN 'surplus' WHEN -1 THEN 'short' WHEN 0 THEN 'ok' ELSE 'unlogged'
    END AS status
FROM logged FULL JOIN found USING (filename, sheet_name)
