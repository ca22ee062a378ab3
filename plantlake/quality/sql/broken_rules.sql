-- The violation log without its wording: one row per Bronze row and rule that it breaks.
WITH broken AS (
    SELECT source_table, _id, unnest(critical) AS rule_code, 'CRITICAL' AS severity
    FROM row_verdicts
    UNION ALL
    SELECT source_table, _id, unnest(warning), 'WARNING' FROM row_verdicts
    UNION ALL
    SELECT source_table, _id, unnest(info), 'INFO' FROM row_verdicts
)
SELECT
    'run_1' AS dag_run_id, source_table, _id AS source_row_id, rule_code,
    rule_code[2] AS rule_family, severity, true AS is_violated
FROM broken
