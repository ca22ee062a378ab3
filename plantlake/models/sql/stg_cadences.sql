-- Valid OEE readings with trimmed order codes.
SELECT
    _id AS source_id, trim(r.code_of, ' ') AS code_of,
    qte_produite, trs_pct, disponibilite_pct, performance_pct, qualite_pct,
    timezone('UTC', run_time) AS validated_at
FROM checked_readings r
WHERE is_valid
