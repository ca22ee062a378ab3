-- Changeover minutes per ordered pair of product codes.
SELECT
    a.produit_code AS from_code,
    b.produit_code AS to_code,
    count(*) AS n_changeovers,
    sum(duree_min)::DECIMAL(20, 2) AS total_min,
    median(duree_min::DOUBLE) AS median_min,
    max(duree_min) AS max_min
FROM checked_changeovers
JOIN coded_orders a ON a.code_of = trim(of_precedent, ' ')
JOIN coded_orders b ON b.code_of = trim(of_suivant, ' ')
WHERE is_valid AND from_code IS NOT NULL AND to_code IS NOT NULL
GROUP BY ALL
