WITH versions AS (
    SELECT ts FROM bars SEMI JOIN (${valid_bars}) USING (symbol, ts)
    UNION ALL
    SELECT ts FROM raw_bars JOIN (${provider_bars_ingest}) USING (row_id) WHERE status = 'ok'
),
stored AS (SELECT CAST(ts AS DATE) AS session, count(*) AS n_versions FROM versions GROUP BY ALL),
kept AS (SELECT *, ts > max(ts) OVER () - INTERVAL 60 DAY AS is_live FROM (${bar_history_upsert}))
SELECT
    session, n_versions, count(*) FILTER (is_live) AS n_live, count(*) FILTER (NOT is_live) AS n_archived,
    n_versions - count(*) AS n_dropped, count(DISTINCT symbol) AS n_symbols, sum(close * volume) AS turnover
FROM stored JOIN kept ON session = CAST(ts AS DATE)
GROUP BY session, n_versions
