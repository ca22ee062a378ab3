-- Silver after two runs: the first run to send a row to a destination keeps it there.
WITH routed AS (
    SELECT 'run_1' AS dag_run_id, * FROM row_verdicts_at_cutoff
    UNION ALL
    SELECT 'run_2', * FROM row_verdicts
)
SELECT
    source_table, destination, _id, dag_run_id,
    if(is_valid, quality_flags, array_to_string(failed_rules, ', ')) AS rule_codes
FROM routed
QUALIFY dag_run_id = min(dag_run_id) OVER (PARTITION BY source_table, destination, _id)
