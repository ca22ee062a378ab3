-- Runs of consecutive orders with the same text, per product code.
WITH numbered AS (
    SELECT
        produit_code AS code, produit, date_debut,
        row_number() OVER (PARTITION BY produit_code ORDER BY date_debut, code_of) AS place,
        place - row_number() OVER (PARTITION BY produit ORDER BY date_debut, code_of) AS streak
    FROM coded_orders
    WHERE produit_code IS NOT NULL
)
SELECT
    code,
    (row_number() OVER versions)::INTEGER AS version_no,
    produit,
    min(date_debut) AS valid_from,
    lead(min(date_debut)) OVER versions AS valid_to,
    count(*) AS n_orders,
    valid_to IS NULL AS is_current
FROM numbered
GROUP BY code, produit, streak
WINDOW versions AS (PARTITION BY code ORDER BY min(place))
