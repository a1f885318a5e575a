WITH kept AS (
    SELECT *, CASE WHEN prob_up >= 0.54e0 THEN 'BULLISH' WHEN prob_up <= 0.46e0 THEN 'BEARISH' END AS direction
    FROM scores
    WHERE prob_up BETWEEN 0 AND 1
    QUALIFY score_id = max(score_id) OVER (PARTITION BY desk_id, symbol, ts)
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY desk_id, symbol ORDER BY ts)
        - row_number() OVER (PARTITION BY desk_id, symbol, direction ORDER BY ts) AS island
    FROM kept
)
SELECT
    desk_id, symbol, min(ts) AS start_ts, max(ts) AS end_ts, direction, count(*) AS n_scores,
    max(greatest(prob_up, 1 - prob_up)) AS peak_confidence
FROM islands
WHERE direction IS NOT NULL
GROUP BY desk_id, symbol, direction, island
