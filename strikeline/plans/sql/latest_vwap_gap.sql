SELECT symbol, ts, close, vwap, dist_to_vwap, vix_level AS vix_close
FROM (${bar_windows}) JOIN instruments USING (symbol)
QUALIFY ts = max(ts) OVER (PARTITION BY symbol)
