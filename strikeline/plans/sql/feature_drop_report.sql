WITH received AS (SELECT symbol, count(*) AS n_rows, count(DISTINCT ts) AS n_distinct FROM bars GROUP BY symbol),
fates AS (
    SELECT symbol, CASE
        WHEN n <= 19 THEN 'warm_up'
        WHEN n > max(n) OVER (PARTITION BY symbol) - 3 THEN 'no_label'
        WHEN vix_level IS NULL OR vix_change IS NULL THEN 'no_index'
        WHEN session_volume = 0 THEN 'no_volume'
        ELSE 'clean'
    END AS fate
    FROM (${bar_windows})
)
SELECT
    symbol, n_rows, n_rows - n_distinct AS n_repeated, n_distinct - count(fate) AS n_invalid,
    count(*) FILTER (fate = 'warm_up') AS n_warm_up,
    count(*) FILTER (fate = 'no_label') AS n_no_label,
    count(*) FILTER (fate = 'no_index') AS n_no_index,
    count(*) FILTER (fate = 'no_volume') AS n_no_volume,
    count(*) FILTER (fate = 'clean') AS n_clean
FROM received LEFT JOIN fates USING (symbol)
GROUP BY symbol, n_rows, n_distinct
