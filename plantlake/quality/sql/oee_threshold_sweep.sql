-- Flags and scores of the valid readings under three settings of the thresholds.
WITH tested AS (
    SELECT
        setting,
        _id,
        [trs_pct < low, trs_pct > high, disponibilite_pct < low, performance_pct < low,
            qualite_pct < quality] AS tests,
        len(list_filter(tests, lambda met: met)) AS n_met
    FROM (VALUES ('loose', 70, 110, 90), ('default', 80, 100, 95), ('strict', 85, 95, 98))
        AS settings (setting, low, high, quality)
    LEFT JOIN checked_readings ON is_valid
)
SELECT
    setting,
    count(_id) AS n_valid,
    count(*) FILTER (tests[1]) AS n_trs_low,
    count(*) FILTER (tests[2]) AS n_trs_high,
    count(*) FILTER (tests[3]) AS n_availability_low,
    count(*) FILTER (tests[4]) AS n_performance_low,
    count(*) FILTER (tests[5]) AS n_quality_low,
    count(*) FILTER (n_met > 0) AS n_flagged,
    avg((100 * (1 - n_met / 12))::DECIMAL(5, 2)) FILTER (_id IS NOT NULL) AS mean_score
FROM tested
GROUP BY setting
