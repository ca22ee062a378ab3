-- Scrap entries with the rules that they break, by severity.
SELECT
    *,
    list_distinct([
        if(trim(code_of, ' ') <> '', NULL, 'QA007'),
        if(quantite <= 0, 'QA008', NULL)
    ]) AS critical,
    if(trim(motif, ' ') <> '', [], ['QD005']) AS warning,
    if(trim(composant_cible, ' ') <> '', [], ['QD007']) AS info,
    len(critical || warning) = 0 AS is_valid
FROM raw_excel_rebuts JOIN run_clock ON _ingested_at < loaded_before
