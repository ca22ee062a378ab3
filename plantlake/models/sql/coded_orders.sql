-- Current orders with the code of their product.
SELECT *, trim(regexp_extract_all(produit, '\[([^\]]+)\]', 1)[1], ' ') AS produit_code
FROM stg_realisations
