-- Each distinct valid stop.
SELECT DISTINCT code_of, machine, type_arret, motif, date_debut, date_fin, duree_min FROM stg_arrets
