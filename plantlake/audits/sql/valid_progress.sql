-- Valid progress reports with trimmed order codes.
SELECT
    _id, trim(p.code_of, ' ') AS code_of, date_rapport,
    qte_produite, qte_rebut, cumul_prod, cumul_rebut
FROM checked_progress p
WHERE is_valid
