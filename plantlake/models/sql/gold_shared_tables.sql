-- Each model's published name and size. Once earlier builds have expired, nothing more is stored.
SELECT
    model,
    layer || '.' || model AS published_name,
    row_count,
    if(layer IN ('gold', 'gold_ml'), row_count, NULL) AS rows_stored
FROM gold_full_refresh
