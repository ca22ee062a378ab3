-- Valid scrap entries with trimmed text.
SELECT
    _id AS source_id,
    trim(s.code_of, ' ') AS code_of, trim(s.motif, ' ') AS motif,
    trim(s.composant_cible, ' ') AS composant_cible,
    quantite, date_saisie,
    timezone('UTC', run_time) AS date_validation
FROM checked_scrap s
WHERE is_valid
