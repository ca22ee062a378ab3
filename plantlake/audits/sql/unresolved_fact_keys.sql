-- The null dimension keys of each fact row.
WITH unresolved AS (
    SELECT
        'fact_production' AS model, production_key AS fact_key, code_of, machine_key, temps_key,
        if(produit_key IS NULL, 'produit_key', NULL) AS other
    FROM fact_production
    UNION ALL
    SELECT
        'fact_arrets', arret_key, code_of, machine_key, temps_key,
        if(motif_key IS NULL, 'motif_key', NULL)
    FROM fact_arrets
    UNION ALL
    SELECT
        'fact_rebuts', rebut_key, code_of, machine_key, temps_key,
        if(produit_key IS NULL, 'produit_key', NULL)
    FROM fact_rebuts
)
SELECT model, fact_key, other AS column_name, code_of FROM unresolved WHERE other IS NOT NULL
UNION
SELECT model, fact_key, 'machine_key', code_of FROM unresolved WHERE machine_key IS NULL
UNION
SELECT model, fact_key, 'temps_key', code_of FROM unresolved WHERE temps_key IS NULL
