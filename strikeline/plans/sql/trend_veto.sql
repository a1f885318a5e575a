SELECT
    score_id, desk_id, symbol, ts, direction, trend_alignment,
    trend_alignment = CASE direction WHEN 'BULLISH' THEN -1 ELSE 1 END AS vetoed
FROM (${direction_calls}) JOIN (${ema_trend}) USING (symbol, ts)
