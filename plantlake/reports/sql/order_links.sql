-- The distinct links between two different orders.
SELECT DISTINCT trim(of_precedent, ' ') AS src, trim(of_suivant, ' ') AS dst
FROM checked_changeovers
WHERE is_valid AND src <> '' AND dst <> '' AND src <> dst
