WITH called AS (
    SELECT *, CASE
        WHEN prob_up >= (50 + half_width) / 100 THEN 1
        WHEN prob_up <= (50 - half_width) / 100 THEN 0
    END AS expected
    FROM (SELECT *, CAST(unnest(range(11)) AS INTEGER) AS half_width FROM (${checked_scores}))
)
SELECT
    desk_id, half_width, count(expected) AS n_calls, count(*) FILTER (expected = target) AS n_hits,
    n_calls / count(*) AS coverage, n_hits / nullif(n_calls, 0) AS hit_rate
FROM called
GROUP BY desk_id, half_width
