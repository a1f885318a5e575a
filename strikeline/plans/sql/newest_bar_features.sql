SELECT
    symbol, ts, close AS spot, log_return, atr_14, rsi_14, vix_level, vix_change, squeeze_factor,
    CAST(obv_slope AS DOUBLE) AS obv_slope, dist_to_vwap, trend_alignment,
    max(n) OVER (PARTITION BY symbol) - n AS bars_behind
FROM (${bar_indicators})
QUALIFY n = max(n) FILTER (complete) OVER (PARTITION BY symbol)
