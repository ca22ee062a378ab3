-- One row per product text that has a code.
SELECT
    md5(produit_code) AS produit_key,
    produit_code AS code,
    trim(regexp_replace(produit, '^\[[^\]]+\][[:space:]]*-[[:space:]]*', ''), ' ') AS libelle,
    NULL::VARCHAR AS famille,
    NULL::VARCHAR AS gamme
FROM coded_orders
WHERE produit_code IS NOT NULL
GROUP BY produit, produit_code
