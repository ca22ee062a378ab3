-- Scrap entries with the keys of their order's machine and product, and of their own day.
SELECT
    md5(s.source_id::VARCHAR) AS rebut_key, code_of, machine_key, produit_key,
    composant_cible, motif, temps_key, quantite, date_saisie
FROM stg_rebuts s
LEFT JOIN coded_orders USING (code_of)
LEFT JOIN dim_machine USING (machine)
LEFT JOIN dim_produit ON code = produit_code
LEFT JOIN dim_temps ON date = date_saisie::DATE
