SELECT symbol, ts, session_volume, vwap, dist_to_vwap FROM (${bar_windows})
