WITH RECURSIVE prints AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS n FROM (${valid_ticks})
),
smoothed AS (
    SELECT seq, symbol, ts, price AS ewma_span, price AS ewma_alpha, n FROM prints WHERE n = 1
    UNION ALL
    SELECT
        tick.seq, tick.symbol, tick.ts,
        ewma_span + (price - ewma_span) * 2 / 76, ewma_alpha + (price - ewma_alpha) / 1000, tick.n
    FROM smoothed JOIN prints AS tick ON tick.symbol = smoothed.symbol AND tick.n = smoothed.n + 1
)
SELECT * EXCLUDE (n) FROM smoothed
