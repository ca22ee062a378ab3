-- Progress reports with the rules that they break, by severity.
SELECT
    *,
    if(trim(code_of, ' ') <> '', [], ['QA011']) AS critical,
    list_distinct([
        if(qte_produite < 0, 'QA012', NULL),
        if(cumul_rebut > cumul_prod, 'QC008', NULL)
    ]) AS warning,
    []::VARCHAR[] AS info,
    len(critical || warning) = 0 AS is_valid
FROM raw_excel_progressions JOIN run_clock ON _ingested_at < loaded_before
