-- The feature table of the distinct valid bars in "series".
SELECT
    symbol, ts, close, log_return, atr_14, rsi_14, vix_level, vix_change, squeeze_factor,
    CAST(obv_slope AS DOUBLE) AS obv_slope, dist_to_vwap, trend_alignment, vwap, ema_fast, ema_slow,
    forward_return, target
FROM (${series_indicators})
WHERE complete AND forward_return IS NOT NULL
