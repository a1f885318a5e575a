SELECT
    symbol,
    ts,
    row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS position,
    CAST(row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) - 1 AS INTEGER) AS bars_back,
    close,
    volume
FROM (${valid_bars})
QUALIFY bars_back < 200
