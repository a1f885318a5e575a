SELECT symbol, ts, n AS n_bars, close, atr_14, rsi_14, obv, vwap, ema_fast, ema_slow, trend_alignment
FROM (${bar_indicators})
QUALIFY n = max(n) OVER (PARTITION BY symbol)
