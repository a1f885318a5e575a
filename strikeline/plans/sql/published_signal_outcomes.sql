WITH names AS (
    SELECT coalesce(display_name, replace(symbol, '.NS', '')) AS ticker, min(symbol) AS symbol FROM instruments GROUP BY 1
),
signals AS (
    SELECT *
    FROM (${snapshots_flatten}) LEFT JOIN names USING (ticker)
    WHERE run_ts IS NOT NULL AND direction IN ('BULLISH', 'BEARISH')
),
moves AS (SELECT *, lead(ts, 3) OVER (PARTITION BY symbol ORDER BY ts) AS exit_ts FROM (${forward_labels}))
SELECT
    snapshot_id, position, direction, signals.symbol, ts AS entry_ts, exit_ts,
    CASE direction WHEN 'BULLISH' THEN forward_return ELSE 0 - forward_return END AS signed_return,
    signed_return > 0 AS hit
FROM signals ASOF LEFT JOIN moves ON signals.symbol = moves.symbol AND run_ts >= ts
