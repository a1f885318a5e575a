-- Adds the instrument's terms and the at-the-money option's to the rows of "spots".
SELECT
    spots.*,
    universe_order,
    coalesce(display_name, replace(symbol, '.NS', '')) AS ticker,
    coalesce(lot_size, 25) AS lot_size,
    CASE WHEN strike_step > 0 THEN strike_step WHEN spot > 2000 THEN 100 WHEN spot > 1000 THEN 50 ELSE 10 END AS step,
    CAST(round_even(spot / step, 0) AS BIGINT) * step AS strike,
    3 / 365 AS time_to_expiry,
    0.065e0 AS risk_free_rate
FROM spots LEFT JOIN instruments USING (symbol)
