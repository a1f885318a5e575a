WITH spots AS (SELECT score_id, symbol, direction, close AS spot FROM (${direction_calls}) JOIN (${valid_bars}) USING (symbol, ts))
SELECT
    score_id, symbol, ticker, spot, step AS strike_step, strike,
    CASE direction WHEN 'BULLISH' THEN 'CE' ELSE 'PE' END AS option_type,
    strike || ' ' || option_type AS contract,
    lot_size
FROM (${atm_terms})
