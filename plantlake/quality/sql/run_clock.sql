-- The default run: its time, and that it sees every Bronze row.
SELECT TIMESTAMP '2026-06-01' AS run_time, TIMESTAMP 'infinity' AS loaded_before
