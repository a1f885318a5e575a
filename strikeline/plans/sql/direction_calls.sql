SELECT
    score_id, desk_id, symbol, ts,
    CASE WHEN prob_up > 0.5 THEN 'BULLISH' ELSE 'BEARISH' END AS direction,
    greatest(prob_up, 1 - prob_up) AS confidence
FROM scores
WHERE prob_up BETWEEN 0 AND 0.46e0 OR prob_up BETWEEN 0.54e0 AND 1
