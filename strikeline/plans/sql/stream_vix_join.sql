SELECT symbol, ts, vix_seq, vix_ts, vix_close
FROM (SELECT DISTINCT symbol, ts FROM bars) ASOF LEFT JOIN (${index_readings}) ON ts >= vix_ts
