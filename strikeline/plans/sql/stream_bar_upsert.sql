SELECT symbol, ts, open, high, low, close, volume, fetched_at, row_id, count(*) OVER bar AS n_versions
FROM (${provider_bars_ingest})
WHERE status = 'ok'
WINDOW bar AS (PARTITION BY symbol, ts)
QUALIFY row_number() OVER (bar ORDER BY fetched_at DESC, row_id DESC) = 1
