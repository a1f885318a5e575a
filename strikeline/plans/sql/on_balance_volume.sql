SELECT symbol, ts, obv, obv_slope FROM (${bar_windows})
