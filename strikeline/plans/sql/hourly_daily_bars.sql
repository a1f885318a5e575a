WITH fine AS (${valid_bars}),
placed AS (
    SELECT *, 'hour' AS grain, date_trunc('hour', ts - INTERVAL 15 MINUTE) + INTERVAL 15 MINUTE AS start FROM fine
    UNION ALL
    SELECT *, 'day', CAST(CAST(ts AS DATE) AS TIMESTAMP) FROM fine
)
SELECT
    symbol, grain, start AS ts,
    arg_min(open, placed.ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, placed.ts) AS close,
    CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_bars, sum(close * volume) / nullif(sum(volume), 0) AS vwap
FROM placed
GROUP BY symbol, grain, start
