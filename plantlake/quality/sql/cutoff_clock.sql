-- A run at the default cutoff, which sees only the rows loaded before it.
SELECT TIMESTAMP '2026-04-01' AS run_time, TIMESTAMP '2026-04-01' AS loaded_before
