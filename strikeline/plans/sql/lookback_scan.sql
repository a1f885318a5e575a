SELECT DISTINCT
    symbol,
    ts,
    CASE WHEN isfinite(open) THEN open END AS open,
    CASE WHEN isfinite(high) THEN high END AS high,
    CASE WHEN isfinite(low) THEN low END AS low,
    CASE WHEN isfinite(close) THEN close END AS close,
    volume,
    universe_order
FROM bars JOIN instruments USING (symbol)
WHERE ts > (SELECT max(ts) FROM bars) - INTERVAL 60 DAY
