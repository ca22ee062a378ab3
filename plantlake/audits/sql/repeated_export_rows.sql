-- Groups of Bronze rows that are equal in every business column.
SELECT source_table, first_id, last_id, n_copies, n_files, first_file
FROM (
    SELECT
        * EXCLUDE (_id, _source_file, _ingested_at, _dag_run_id),
        min(_id) AS first_id,
        max(_id) AS last_id,
        count(*) AS n_copies,
        count(DISTINCT _source_file) AS n_files,
        first(_source_file ORDER BY _id) AS first_file
    FROM bronze_rows
    GROUP BY ALL
)
WHERE n_copies > 1
