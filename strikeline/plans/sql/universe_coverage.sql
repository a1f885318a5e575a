WITH received AS (SELECT symbol, count(*) AS n_rows FROM bars GROUP BY symbol),
usable AS (
    SELECT
        symbol, count(*) AS n_valid, count(DISTINCT CAST(ts AS DATE)) AS n_sessions,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM (${valid_bars})
    GROUP BY symbol
)
SELECT
    symbol,
    universe_order IS NOT NULL AS listed,
    coalesce(display_name, replace(symbol, '.NS', '')) AS ticker,
    coalesce(lot_size, 25) AS lot_size,
    coalesce(n_rows, 0) AS n_rows,
    coalesce(n_valid, 0) AS n_valid,
    coalesce(n_sessions, 0) AS n_sessions,
    first_ts,
    last_ts,
    universe_order IS NOT NULL AND first_ts IS NOT NULL AND EXISTS (FROM vol_index) AS runnable
FROM instruments FULL JOIN received USING (symbol) LEFT JOIN usable USING (symbol)
