-- The 18 checks and their failures. Order codes need not be unique.
WITH checks AS (
    SELECT
        *,
        unnest(if(column_name = 'code_of', ['not_null'], ['unique', 'not_null'])) AS check_kind
    FROM (VALUES
        ('dim_machine', 'machine_key'), ('dim_produit', 'produit_key'), ('dim_temps', 'temps_key'),
        ('dim_motif_arret', 'motif_key'), ('fact_production', 'production_key'),
        ('fact_production', 'code_of'), ('fact_arrets', 'arret_key'), ('fact_rebuts', 'rebut_key'),
        ('raw_excel_realisations', '_id'), ('raw_excel_realisations', 'code_of')
    ) AS checked (model, column_name)
),
failed AS (
    SELECT model, column_name, 'unique' AS check_kind FROM repeated_key_values
    UNION ALL
    SELECT model, column_name, 'not_null' FROM checked_values WHERE value IS NULL
)
SELECT
    checks.*, count(failed.model) AS failures,
    failures > 0 AS should_warn, failures > 0 AS should_error
FROM checks LEFT JOIN failed USING (model, column_name, check_kind)
GROUP BY checks.model, checks.column_name, checks.check_kind
