-- The pairs of type and reason among valid stops.
SELECT DISTINCT motif_key, type_arret, motif, est_planifie
FROM reason_lookup_unvalidated SEMI JOIN stg_arrets USING (source_id)
