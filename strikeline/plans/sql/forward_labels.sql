SELECT symbol, ts, forward_return, target FROM (${bar_windows})
