SELECT symbol, ts, n - 1 AS position, close, log_return FROM (${bar_windows})
