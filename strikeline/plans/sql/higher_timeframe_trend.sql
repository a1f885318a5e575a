WITH averages AS (
    SELECT
        symbol, grain, ts AS start,
        list_reduce(
            list(close) OVER (PARTITION BY symbol, grain ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            lambda mean, x: mean + (x - mean) * 2 / 13
        ) AS ema
    FROM (${hourly_daily_bars})
)
SELECT
    bar.symbol, ts, hourly.ema AS hour_ema, daily.ema AS day_ema,
    CASE
        WHEN close > hourly.ema AND hourly.ema > daily.ema THEN 1
        WHEN close < hourly.ema AND hourly.ema < daily.ema THEN -1
        ELSE 0
    END AS trend
FROM (${valid_bars}) AS bar
ASOF JOIN (SELECT * FROM averages WHERE grain = 'hour') AS hourly ON bar.symbol = hourly.symbol AND ts >= hourly.start
ASOF JOIN (SELECT * FROM averages WHERE grain = 'day') AS daily ON bar.symbol = daily.symbol AND ts >= daily.start
