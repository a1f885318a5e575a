WITH framed AS (
    SELECT
        *,
        quantile_disc(close, 0.5) OVER (series ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS usual_close,
        row_number() OVER series - row_number() OVER (PARTITION BY symbol, close ORDER BY ts) AS run
    FROM (${valid_bars})
    WINDOW series AS (PARTITION BY symbol ORDER BY ts)
),
measured AS (SELECT *, count(*) OVER (PARTITION BY symbol, close, run) AS run_length FROM framed)
SELECT symbol, ts, rule, usual_close, run_length
FROM measured, unnest(['bad_range', 'spike', 'frozen', 'off_grid']) AS rules (rule)
WHERE CASE rule
    WHEN 'bad_range' THEN high < open OR high < low OR high < close OR low > open OR low > close
    WHEN 'spike' THEN
        len(list_filter([open, high, low, close], lambda price: price > 2 * usual_close OR price < usual_close / 2)) > 0
    WHEN 'frozen' THEN run_length >= 20
    ELSE CAST(ts AS TIME) NOT IN (SELECT TIME '09:15' + to_minutes(5 * range) FROM range(75))
END
