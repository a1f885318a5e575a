WITH prints AS (SELECT * FROM (${valid_ticks}) QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts))
SELECT trade_id, trade.symbol, trade.ts, seq AS tick_seq, prints.ts AS tick_ts, price AS spot
FROM (SELECT DISTINCT * FROM trades) AS trade
ASOF LEFT JOIN prints ON trade.symbol = prints.symbol AND trade.ts >= prints.ts
