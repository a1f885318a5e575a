SELECT symbol, ts, vix_level, vix_change FROM (${bar_windows})
