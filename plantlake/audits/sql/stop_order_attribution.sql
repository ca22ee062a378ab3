-- Every stop against every order of its machine.
SELECT
    s.source_id, s.code_of, s.machine,
    count(o.code_of) AS n_running,
    first(o.code_of ORDER BY o.date_debut DESC, o.code_of) AS running_code_of,
    CASE bool_or(o.code_of = s.code_of)
        WHEN true THEN 'match' WHEN false THEN 'other_order' ELSE 'no_order'
    END AS verdict
FROM stg_arrets s
LEFT JOIN stg_realisations o
    ON o.machine = s.machine AND o.date_debut <= s.date_debut AND s.date_debut < o.date_fin
GROUP BY s.source_id, s.code_of, s.machine
