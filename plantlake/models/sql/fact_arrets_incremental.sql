-- The fact as loaded at the cutoff, with the rows from its latest time on loaded again.
WITH stored AS (SELECT * FROM fact_arrets_at_cutoff),
mark AS (SELECT ifnull(max(date_debut), TIMESTAMP '1900-01-01') AS since FROM stored),
batch AS (SELECT * FROM fact_arrets SEMI JOIN mark ON date_debut >= since)
SELECT *, 1 AS load_no FROM stored ANTI JOIN batch USING (arret_key)
UNION ALL
SELECT *, 2 FROM batch
