-- Every finished order against every earlier one of its machine.
SELECT DISTINCT ON (o.code_of)
    o.code_of, o.machine, o.date_debut,
    earlier.code_of AS overlaps_code_of,
    epoch(least(o.date_fin, earlier.date_fin) - o.date_debut) / 60 AS overlap_min
FROM stg_realisations o JOIN stg_realisations earlier USING (machine)
WHERE (earlier.date_debut, earlier.code_of) < (o.date_debut, o.code_of)
    AND o.date_debut < earlier.date_fin
    AND o.date_debut < o.date_fin
ORDER BY o.code_of, earlier.date_fin DESC, earlier.code_of DESC
