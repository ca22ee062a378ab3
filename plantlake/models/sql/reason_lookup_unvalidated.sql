-- The reason of every Bronze stop, with a stand-in for nulls.
SELECT
    *,
    md5(type_arret || '||' || motif) AS motif_key,
    regexp_matches(lower(type_arret), 'planifi|maintenance preventive|changement') AS est_planifie
FROM (
    SELECT
        _id AS source_id,
        ifnull(trim(s.type_arret, ' '), 'NON_RENSEIGNE') AS type_arret,
        ifnull(trim(s.motif, ' '), 'NON_RENSEIGNE') AS motif
    FROM raw_excel_arrets s
)
