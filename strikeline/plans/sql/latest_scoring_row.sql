SELECT
    symbol, ts, close AS spot, log_return, atr_14, rsi_14, vix_level, vix_change, squeeze_factor, obv_slope,
    dist_to_vwap, trend_alignment, n_returns, sigma
FROM (${feature_volatility})
QUALIFY ts = max(ts) OVER (PARTITION BY symbol)
