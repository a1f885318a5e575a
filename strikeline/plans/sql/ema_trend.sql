SELECT symbol, ts, ema_fast, ema_slow, trend_alignment FROM (${bar_indicators})
