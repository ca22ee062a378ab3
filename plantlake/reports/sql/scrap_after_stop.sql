-- Each scrap entry with the last stop of its order that had ended by then.
WITH ended AS (
    SELECT * FROM stg_arrets
    WHERE date_fin IS NOT NULL
    QUALIFY source_id = max(source_id) OVER (PARTITION BY code_of, date_fin)
)
SELECT
    r.source_id AS scrap_id, r.code_of, date_saisie, quantite,
    s.source_id AS stop_id, type_arret, s.motif AS stop_motif,
    (epoch_us(date_saisie) - epoch_us(date_fin)) / 6e7 AS minutes_since
FROM stg_rebuts r ASOF LEFT JOIN ended s ON r.code_of = s.code_of AND date_saisie >= date_fin
