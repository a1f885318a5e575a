WITH stored AS (${valid_bars}), fresh AS (${stream_bar_upsert})
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN fresh USING (symbol, ts)
UNION ALL
SELECT symbol, ts, f.open, f.high, f.low, f.close, f.volume, CASE
    WHEN s.close IS NULL THEN 'inserted'
    WHEN (f.open, f.high, f.low, f.close, f.volume) = (s.open, s.high, s.low, s.close, s.volume) THEN 'confirmed'
    ELSE 'revised'
END
FROM fresh AS f LEFT JOIN stored AS s USING (symbol, ts)
