-- Changeovers with the rules that they break, by severity.
SELECT
    *,
    if(date_fin < date_debut, ['QB004'], []) AS critical,
    list_distinct([
        if(trim(machine, ' ') <> '', NULL, 'QA013'),
        if(duree_min > 480, 'QC009', NULL)
    ]) AS warning,
    []::VARCHAR[] AS info,
    len(critical || warning) = 0 AS is_valid
FROM raw_excel_changements JOIN run_clock ON _ingested_at < loaded_before
