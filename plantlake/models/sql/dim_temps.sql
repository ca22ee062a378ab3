-- Every day of activity, with a week's margin. No valid row ends before it starts.
WITH moments AS (
    SELECT unnest([date_debut, date_fin])::DATE AS moment FROM stg_realisations
    UNION
    SELECT unnest([date_debut, date_fin])::DATE FROM stg_arrets
),
days AS (
    SELECT unnest(generate_series(min(moment) - 7, max(moment) + 7, INTERVAL 1 DAY))::DATE AS d
    FROM moments
)
SELECT
    strftime(d, '%Y%m%d')::INTEGER AS temps_key,
    d AS date,
    isoyear(d)::INTEGER AS annee,
    month(d)::INTEGER AS mois,
    rpad(monthname(d), 9, ' ') AS nom_mois,
    week(d)::INTEGER AS semaine,
    isodow(d)::INTEGER AS jour_semaine_num,
    rpad(dayname(d), 9, ' ') AS jour_semaine_nom,
    isodow(d) > 5 AS est_weekend
FROM days
