-- OEE readings with the rules that they break, by severity.
SELECT
    *,
    list_distinct([
        if(trim(code_of, ' ') <> '', NULL, 'QA009'),
        if(trs_pct > 150, 'QC003', NULL),
        if(trs_pct < 0, 'QC003B', NULL),
        if(disponibilite_pct > 150, 'QC004', NULL),
        if(performance_pct > 150, 'QC005', NULL),
        if(qualite_pct > 150, 'QC006', NULL)
    ]) AS critical,
    if(qte_produite < 0, ['QA010'], []) AS warning,
    list_distinct([
        if(trs_pct >= 0 AND trs_pct < 80, 'QC003C', NULL),
        if(trs_pct > 100 AND trs_pct <= 150, 'QC003D', NULL),
        if(disponibilite_pct < 80, 'QC004B', NULL),
        if(performance_pct < 80, 'QC005B', NULL),
        if(qualite_pct < 95, 'QC006B', NULL)
    ]) AS info,
    len(critical || warning) = 0 AS is_valid
FROM raw_excel_cadences JOIN run_clock ON _ingested_at < loaded_before
