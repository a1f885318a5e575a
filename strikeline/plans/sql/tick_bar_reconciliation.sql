WITH made AS (${ticks_to_bars}), given AS (${valid_bars})
SELECT
    symbol,
    CAST(ts AS DATE) AS session,
    count(made.close + given.close) AS n_both,
    count(*) - count(given.close) AS n_ticks_only,
    count(*) - count(made.close) AS n_provider_only,
    count(*) FILTER (made.high - given.high > 0.005 OR given.low - made.low > 0.005) AS n_outside,
    max(abs(made.close / given.close - 1)) AS max_close_gap,
    sum(made.volume) FILTER (given.close > 0) / nullif(sum(given.volume) FILTER (made.close > 0), 0) AS volume_ratio
FROM made FULL JOIN given USING (symbol, ts)
WHERE CAST(ts AS DATE) IN (SELECT CAST(ts AS DATE) FROM made INTERSECT SELECT CAST(ts AS DATE) FROM given)
GROUP BY 1, 2
