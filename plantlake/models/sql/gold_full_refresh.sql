-- Each model with its layer and its number of rows.
SELECT 'stg_realisations' AS model, 'gold_staging' AS layer, count(*) AS row_count
FROM stg_realisations
UNION ALL SELECT 'stg_arrets', 'gold_staging', count(*) FROM stg_arrets
UNION ALL SELECT 'stg_cadences', 'gold_staging', count(*) FROM stg_cadences
UNION ALL SELECT 'stg_rebuts', 'gold_staging', count(*) FROM stg_rebuts
UNION ALL SELECT 'int_production_cadence', 'gold_intermediate', count(*) FROM int_production_cadence
UNION ALL SELECT 'dim_machine', 'gold', count(*) FROM dim_machine
UNION ALL SELECT 'dim_produit', 'gold', count(*) FROM dim_produit
UNION ALL SELECT 'dim_motif_arret', 'gold', count(*) FROM dim_motif_arret
UNION ALL SELECT 'dim_temps', 'gold', count(*) FROM dim_temps
UNION ALL SELECT 'fact_production', 'gold', count(*) FROM fact_production
UNION ALL SELECT 'fact_arrets', 'gold', count(*) FROM fact_arrets
UNION ALL SELECT 'fact_rebuts', 'gold', count(*) FROM fact_rebuts
UNION ALL SELECT 'production_features', 'gold_ml', count(*) FROM production_features
