-- Valid stops with trimmed text.
SELECT
    _id AS source_id,
    trim(s.code_of, ' ') AS code_of, trim(s.machine, ' ') AS machine,
    trim(s.motif, ' ') AS motif, trim(s.type_arret, ' ') AS type_arret,
    date_debut, date_fin, duree_min,
    timezone('UTC', run_time) AS validated_at
FROM checked_stops s
WHERE is_valid
