-- Order snapshots with the rules that they break, by severity. list_distinct drops the nulls.
SELECT
    *,
    list_distinct([
        if(trim(code_of, ' ') <> '', NULL, 'QA001'),
        if(date_debut IS NULL, 'QA002', NULL),
        if(qte_prevue < 0, 'QA003', NULL),
        if(qte_produite < 0, 'QA004', NULL),
        if(date_fin < date_debut, 'QB001', NULL),
        if(qte_rebut > qte_produite, 'QC002', NULL),
        if(trim(atelier, ' ') <> '', NULL, 'QD001'),
        if(trim(machine, ' ') <> '', NULL, 'QD002')
    ]) AS critical,
    list_distinct([
        if(year(date_debut) < 2020, 'QB003', NULL),
        if(date_debut > run_time + INTERVAL 1 DAY, 'QB003', NULL),
        if(qte_prevue > 0 AND qte_produite > 3 * qte_prevue::BIGINT, 'QC001', NULL),
        if(trim(produit, ' ') <> '', NULL, 'QD003')
    ]) AS warning,
    []::VARCHAR[] AS info,
    len(critical || warning) = 0 AS is_valid
FROM raw_excel_realisations JOIN run_clock ON _ingested_at < loaded_before
