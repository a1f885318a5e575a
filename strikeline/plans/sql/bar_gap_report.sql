WITH fine AS (${valid_bars}),
slots AS (
    SELECT unnest(range(session + TIME '09:15', session + TIME '15:30', INTERVAL 5 MINUTE)) AS slot
    FROM (SELECT DISTINCT CAST(ts AS DATE) AS session FROM fine)
),
filled AS (
    SELECT symbol, ts, lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS previous FROM fine JOIN slots ON slot = ts
)
SELECT symbol, min(slot) AS first_missing, max(slot) AS last_missing, count(*) AS n_missing
FROM filled JOIN slots ON slot > previous AND slot < ts
GROUP BY symbol, ts
