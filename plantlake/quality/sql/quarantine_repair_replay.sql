-- Quarantined stops after correction. The corrections mend exactly three of the rules.
SELECT
    _id,
    if('QB002' IN critical, s.date_fin, s.date_debut) AS date_debut,
    if('QB002' IN critical, s.date_debut, s.date_fin) AS date_fin,
    if('QD006' IN warning, 'NON_RENSEIGNE', s.type_arret) AS type_arret,
    if('QD004' IN warning, 'NON_RENSEIGNE', s.motif) AS motif,
    list_sort(critical || warning) AS rules_before,
    list_filter(rules_before, lambda code: code NOT IN ('QB002', 'QD004', 'QD006')) AS rules_after,
    len(rules_after) = 0 AS released
FROM checked_stops s
WHERE NOT is_valid
