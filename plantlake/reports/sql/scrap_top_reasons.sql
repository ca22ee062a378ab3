-- The three reasons that scrap the most of each product.
SELECT
    produit_code,
    row_number() OVER (PARTITION BY produit_code ORDER BY scrap_qty DESC, motif)::INTEGER
        AS reason_rank,
    motif, n_entries, scrap_qty,
    100 * scrap_qty / nullif(sum(scrap_qty) OVER (PARTITION BY produit_code), 0) AS share_pct
FROM (
    SELECT produit_code, motif, count(*) AS n_entries, ifnull(sum(quantite), 0)::BIGINT AS scrap_qty
    FROM stg_rebuts JOIN coded_orders USING (code_of)
    WHERE produit_code IS NOT NULL
    GROUP BY ALL
)
QUALIFY reason_rank <= 3
