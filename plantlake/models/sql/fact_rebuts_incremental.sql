-- The fact as loaded at the cutoff, with the rows from its latest time on loaded again.
WITH stored AS (SELECT * FROM fact_rebuts_at_cutoff),
mark AS (SELECT ifnull(max(date_saisie), TIMESTAMP '1900-01-01') AS since FROM stored),
batch AS (SELECT * FROM fact_rebuts SEMI JOIN mark ON date_saisie >= since)
SELECT *, 1 AS load_no FROM stored ANTI JOIN batch USING (rebut_key)
UNION ALL
SELECT *, 2 FROM batch
