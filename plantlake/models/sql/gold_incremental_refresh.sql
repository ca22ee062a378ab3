-- The feature table after an incremental refresh.
SELECT * EXCLUDE (refresh) FROM features_by_refresh WHERE refresh = 'incremental'
