-- Stops with their keys, each really looked up in its dimension.
SELECT
    md5(source_id::VARCHAR) AS arret_key, code_of, machine_key, motif_key, temps_key,
    date_debut, date_fin, duree_min
FROM stg_arrets
LEFT JOIN dim_machine USING (machine)
LEFT JOIN dim_motif_arret USING (type_arret, motif)
LEFT JOIN dim_temps ON date = date_debut::DATE
