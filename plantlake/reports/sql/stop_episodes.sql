-- Each machine's stops merged where they overlap or touch: once all, once the unplanned only.
WITH scoped AS (
    SELECT DISTINCT
        machine, date_debut, date_fin, unnest([false, NOT est_planifie]) AS unplanned_only
    FROM stg_arrets JOIN dim_motif_arret USING (type_arret, motif)
    WHERE machine <> '' AND date_fin IS NOT NULL
),
marked AS (
    SELECT
        *,
        date_debut > max(date_fin) OVER (
            PARTITION BY machine, unplanned_only ORDER BY date_debut, date_fin
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS after_gap
    FROM scoped
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_gap) OVER (PARTITION BY machine, unplanned_only ORDER BY date_debut)
            AS episode
    FROM marked
)
SELECT machine, unplanned_only, min(date_debut) AS began, max(date_fin) AS ended
FROM numbered
GROUP BY machine, unplanned_only, episode
