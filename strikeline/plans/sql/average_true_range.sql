SELECT symbol, ts, true_range, atr_14 FROM (${bar_indicators})
