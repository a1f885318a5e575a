WITH parts AS (
    SELECT DISTINCT *, regexp_extract(
        coalesce(datetime_text, date_text),
        '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z',
        ['day', 'clock', 'zone']
    ) AS part
    FROM raw_bars
),
converted AS (
    SELECT
        row_id,
        symbol,
        try_cast(trim(part.day || ' ' || part.clock) AS TIMESTAMP) + to_minutes(CASE part.zone
            WHEN '' THEN 0
            WHEN 'Z' THEN 330
            ELSE 330 - CAST(part.zone[1:3] AS INTEGER) * 60 - CAST(part.zone[1] || part.zone[5:6] AS INTEGER)
        END) AS ts,
        CASE WHEN isfinite(open) THEN open END AS open,
        CASE WHEN isfinite(high) THEN high END AS high,
        CASE WHEN isfinite(low) THEN low END AS low,
        CASE WHEN isfinite(close) THEN close END AS close,
        volume,
        fetched_at
    FROM parts
)
SELECT *, CASE
    WHEN symbol IS NULL THEN 'no_symbol'
    WHEN ts IS NULL THEN 'bad_time'
    WHEN (open > 0 AND high > 0 AND low > 0 AND close > 0) IS NOT TRUE THEN 'bad_price'
    WHEN (volume >= 0) IS NOT TRUE THEN 'bad_volume'
    ELSE 'ok'
END AS status
FROM converted
