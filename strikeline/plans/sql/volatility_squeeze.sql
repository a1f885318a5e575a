SELECT symbol, ts, bb_mid, bb_std, squeeze_factor FROM (${bar_windows})
