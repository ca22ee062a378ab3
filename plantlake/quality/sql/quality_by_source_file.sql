-- Each file's quality rate and the rule that rejects most of its rows.
WITH files AS (
    SELECT
        _source_file,
        count(*) AS rows_checked,
        count(*) FILTER (NOT is_valid) AS rows_quarantined,
        ((20000 * (rows_checked - rows_quarantined) + rows_checked) // (2 * rows_checked) * 0.01)
            ::DECIMAL(5, 2) AS quality_rate_pct
    FROM row_verdicts
    GROUP BY _source_file
),
worst AS (
    SELECT _source_file, top_rule
    FROM (SELECT _source_file, unnest(failed_rules) AS top_rule FROM row_verdicts)
    GROUP BY _source_file, top_rule
    QUALIFY row_number() OVER (PARTITION BY _source_file ORDER BY count(*) DESC, top_rule) = 1
)
SELECT files.*, quality_rate_pct < 90 AS below_threshold, top_rule
FROM files LEFT JOIN worst USING (_source_file)
