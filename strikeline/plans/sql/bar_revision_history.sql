WITH changed AS (
    SELECT *
    FROM (${provider_bars_ingest})
    WHERE status = 'ok'
    QUALIFY (open, high, low, close, volume) IS DISTINCT FROM
        lag((open, high, low, close, volume)) OVER (PARTITION BY symbol, ts ORDER BY fetched_at, row_id)
)
SELECT
    symbol, ts, CAST(row_number() OVER w AS INTEGER) AS version, open, high, low, close, volume,
    fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM changed
WINDOW w AS (PARTITION BY symbol, ts ORDER BY fetched_at, row_id)
