-- Five-minute bars of the distinct valid ticks in "prints".
SELECT
    symbol,
    time_bucket(INTERVAL 5 MINUTE, prints.ts) AS ts,
    first(price ORDER BY prints.ts, seq) AS open,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY prints.ts, seq) AS close,
    CAST(sum(size) AS BIGINT) AS volume,
    count(*) AS n_ticks
FROM prints
GROUP BY 1, 2
