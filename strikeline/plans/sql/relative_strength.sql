SELECT symbol, ts, avg_gain, avg_loss, rsi_14 FROM (${bar_indicators})
