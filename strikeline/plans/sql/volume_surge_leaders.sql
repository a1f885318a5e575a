WITH peaks AS (
    SELECT CAST(ts AS DATE) AS session, *
    FROM (${relative_volume})
    WHERE rvol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, session ORDER BY rvol DESC, ts) = 1
)
SELECT
    session, CAST(row_number() OVER (PARTITION BY session ORDER BY rvol DESC, symbol) AS INTEGER) AS surge_rank,
    symbol, ts, volume, rvol
FROM peaks
QUALIFY surge_rank <= 10
