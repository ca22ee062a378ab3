-- Each order takes a neighbour's campaign for as long as that has a smaller name.
WITH RECURSIVE neighbours AS (
    SELECT src, dst FROM order_links UNION SELECT dst, src FROM order_links
),
labels (code_of, campaign_id) USING KEY (code_of) AS (
    SELECT DISTINCT src, src FROM neighbours
    UNION ALL
    SELECT n.dst, min(offered.campaign_id)
    FROM labels offered
    JOIN neighbours n ON n.src = offered.code_of
    JOIN recurring.labels held ON held.code_of = n.dst
    WHERE offered.campaign_id < held.campaign_id
    GROUP BY n.dst
)
SELECT *, count(*) OVER (PARTITION BY campaign_id) AS campaign_size FROM labels
