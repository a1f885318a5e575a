SELECT symbol, ts, vix_ts, vix_close, date_sub('second', vix_ts, ts) AS age_seconds FROM (${stream_vix_join})
