SELECT symbol, ts, volume, mean_volume, rvol FROM (${bar_windows})
