-- Every Bronze row with its broken rules, its destination and what is stored with it there.
WITH checked AS (
    SELECT 'raw_excel_realisations' AS source_table, 11 AS n_rules, * FROM checked_orders
    UNION ALL BY NAME
    SELECT 'raw_excel_arrets' AS source_table, 7 AS n_rules, * FROM checked_stops
    UNION ALL BY NAME
    SELECT 'raw_excel_rebuts' AS source_table, 4 AS n_rules, * FROM checked_scrap
    UNION ALL BY NAME
    SELECT 'raw_excel_cadences' AS source_table, 12 AS n_rules, * FROM checked_readings
    UNION ALL BY NAME
    SELECT 'raw_excel_progressions' AS source_table, 3 AS n_rules, * FROM checked_progress
    UNION ALL BY NAME
    SELECT 'raw_excel_changements' AS source_table, 3 AS n_rules, * FROM checked_changeovers
)
SELECT
    source_table, _id, _source_file, _ingested_at, critical, warning, info, is_valid,
    if(is_valid, 'validated', 'quarantine') AS destination,
    if(is_valid, 100 * (1 - len(info) / n_rules), NULL)::DECIMAL(5, 2) AS quality_score,
    CASE
        WHEN is_valid AND len(info) = 0 THEN 'VALID'
        WHEN is_valid THEN array_to_string(list_sort(info), ', ')
    END AS quality_flags,
    if(is_valid, NULL, list_sort(critical || warning)) AS failed_rules,
    CASE
        WHEN len(critical) > 0 THEN 'CRITICAL'
        WHEN len(warning) > 0 THEN 'WARNING'
    END AS severity_max
FROM checked
