SELECT ts AS vix_ts, seq AS vix_seq, CASE WHEN isfinite(vix_close) THEN vix_close END AS vix_close
FROM vol_index
QUALIFY seq = max(seq) OVER (PARTITION BY ts)
