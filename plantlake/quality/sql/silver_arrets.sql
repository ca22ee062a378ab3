-- The verdict on each stop.
SELECT _id, destination, quality_score, quality_flags, failed_rules, severity_max
FROM row_verdicts
WHERE source_table = 'raw_excel_arrets'
