-- OEE and its factors per machine and ISO week.
SELECT
    machine,
    isoyear(date_debut)::INTEGER AS annee,
    week(date_debut)::INTEGER AS semaine,
    count(*) AS n_orders,
    count(trs_pct) AS n_rated,
    count(*) FILTER (trs_pct < 80) AS n_below_target,
    avg(trs_pct) AS trs_mean,
    avg(disponibilite_pct) AS disponibilite_mean,
    avg(performance_pct) AS performance_mean,
    avg(qualite_pct) AS qualite_mean,
    sum(trs_pct::DOUBLE * qte_produite) FILTER (qte_produite > 0)
        / sum(qte_produite) FILTER (qte_produite > 0 AND trs_pct IS NOT NULL) AS trs_weighted
FROM int_production_cadence
GROUP BY ALL
