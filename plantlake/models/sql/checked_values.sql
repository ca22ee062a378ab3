-- Every value of every column that has a constraint.
SELECT 'dim_machine' AS model, 'machine_key' AS column_name, machine_key AS value FROM dim_machine
UNION ALL SELECT 'dim_produit', 'produit_key', produit_key FROM dim_produit
UNION ALL SELECT 'dim_temps', 'temps_key', temps_key::VARCHAR FROM dim_temps
UNION ALL SELECT 'dim_motif_arret', 'motif_key', motif_key FROM dim_motif_arret
UNION ALL SELECT 'fact_production', 'production_key', production_key FROM fact_production
UNION ALL SELECT 'fact_production', 'code_of', code_of FROM fact_production
UNION ALL SELECT 'fact_arrets', 'arret_key', arret_key FROM fact_arrets
UNION ALL SELECT 'fact_rebuts', 'rebut_key', rebut_key FROM fact_rebuts
UNION ALL SELECT 'raw_excel_realisations', '_id', _id::VARCHAR FROM checked_orders WHERE is_valid
UNION ALL SELECT 'raw_excel_realisations', 'code_of', code_of FROM checked_orders WHERE is_valid
