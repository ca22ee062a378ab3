-- The final contents of the validated and quarantine tables.
SELECT source_table, _id, destination, quality_score, quality_flags, failed_rules, severity_max
FROM row_verdicts
