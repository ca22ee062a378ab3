-- Orders with their keys, each really looked up in its dimension.
SELECT
    md5(code_of) AS production_key, code_of, machine_key, produit_key, temps_key,
    o.* EXCLUDE (code_of, atelier, machine, produit, produit_code)
FROM int_production_cadence o
LEFT JOIN dim_machine USING (machine)
LEFT JOIN dim_produit ON code = produit_code
LEFT JOIN dim_temps ON date = date_debut::DATE
