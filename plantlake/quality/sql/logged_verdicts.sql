-- Every row that breaks a rule, with what it breaks.
SELECT
    source_table, _id, _source_file,
    ifnull(v.severity_max, 'INFO') AS severity_max,
    list_sort(critical || warning) AS failed_rules,
    list_sort(info) AS info_flags
FROM row_verdicts v
WHERE len(critical || warning || info) > 0
