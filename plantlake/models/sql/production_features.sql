-- One flat row per order and product row.
SELECT * EXCLUDE (refresh) FROM features_by_refresh WHERE refresh = 'full'
