-- Every machine named by a current order or a valid stop.
SELECT
    md5(machine) AS machine_key,
    machine,
    (SELECT max(o.atelier) FROM stg_realisations o WHERE o.machine = named.machine) AS atelier,
    NULL::VARCHAR AS ligne,
    NULL::DECIMAL(18, 2) AS capacite
FROM (SELECT machine FROM stg_realisations UNION SELECT machine FROM stg_arrets) named
WHERE machine <> ''
