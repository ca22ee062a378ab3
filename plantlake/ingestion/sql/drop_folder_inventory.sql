-- Waiting workbooks with their fingerprints and what the ledger knows of them.
WITH waiting AS (
    SELECT
        file_path AS filename,
        octet_length(file_bytes) AS size_bytes,
        sha256(file_bytes) AS file_hash
    FROM workbooks
    WHERE file_path NOT LIKE '%/%' AND file_path LIKE '%.xlsx'
)
SELECT
    *,
    min(filename) OVER (PARTITION BY file_hash) AS first_copy,
    (SELECT count(*) FROM ingestion_log l WHERE l.file_hash = w.file_hash) AS sheets_logged,
    EXISTS (
        SELECT 1 FROM ingestion_log l WHERE l.filename = w.filename AND l.file_hash <> w.file_hash
    ) AS name_reused
FROM waiting w
