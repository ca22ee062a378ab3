-- Stops with the rules that they break, by severity.
SELECT
    *,
    list_distinct([
        if(trim(code_of, ' ') <> '', NULL, 'QA005'),
        if(date_fin < date_debut, 'QB002', NULL)
    ]) AS critical,
    list_distinct([
        if(duree_min < 0, 'QA006', NULL),
        if(date_debut IS NULL, 'QB005', NULL),
        if(duree_min > 1440, 'QC007', NULL),
        if(trim(motif, ' ') <> '', NULL, 'QD004'),
        if(trim(type_arret, ' ') <> '', NULL, 'QD006')
    ]) AS warning,
    []::VARCHAR[] AS info,
    len(critical || warning) = 0 AS is_valid
FROM raw_excel_arrets JOIN run_clock ON _ingested_at < loaded_before
