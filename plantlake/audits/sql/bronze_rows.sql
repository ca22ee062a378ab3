-- All Bronze rows in one table. A column that a sheet lacks is null.
SELECT 'raw_excel_realisations' AS source_table, 'Realisations' AS sheet_name, *
FROM raw_excel_realisations
UNION ALL BY NAME
SELECT 'raw_excel_arrets' AS source_table, 'Détails Arrêts' AS sheet_name, *
FROM raw_excel_arrets
UNION ALL BY NAME
SELECT 'raw_excel_rebuts' AS source_table, 'Détails Rebuts' AS sheet_name, *
FROM raw_excel_rebuts
UNION ALL BY NAME
SELECT 'raw_excel_cadences' AS source_table, 'Détails Cadences' AS sheet_name, *
FROM raw_excel_cadences
UNION ALL BY NAME
SELECT 'raw_excel_progressions' AS source_table, 'Détails Progressions' AS sheet_name, *
FROM raw_excel_progressions
UNION ALL BY NAME
SELECT 'raw_excel_changements' AS source_table, 'Détails Changements' AS sheet_name, *
FROM raw_excel_changements
