WITH spots AS (
    SELECT scores.*, direction, confidence, close AS spot, trend_alignment, sigma
    FROM scores
    LEFT JOIN (${direction_calls}) USING (score_id, symbol, ts)
    LEFT JOIN (${feature_volatility}) USING (symbol, ts)
),
to_price AS (SELECT *, CASE direction WHEN 'BULLISH' THEN 'CE' ELSE 'PE' END AS option_type FROM (${atm_terms})),
to_size AS MATERIALIZED (${black_scholes})
SELECT *, CASE
    WHEN (prob_up BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_score'
    WHEN spot IS NULL THEN 'no_features'
    WHEN direction IS NULL THEN 'noise_band'
    WHEN trend_alignment = CASE direction WHEN 'BULLISH' THEN -1 ELSE 1 END THEN 'trend_conflict'
    WHEN premium IS NULL THEN 'invalid_contract'
    WHEN required_lots IS NULL THEN 'unsizable'
    ELSE 'signal'
END AS status
FROM (${cheapest_plans})
