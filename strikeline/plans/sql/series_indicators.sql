-- Every indicator, for the distinct valid bars in "series".
WITH RECURSIVE windowed AS MATERIALIZED (${series_windows}),
smoothed AS (
    SELECT symbol, n, true_range AS atr_14, 0e0 AS avg_gain, 0e0 AS avg_loss, close AS ema_fast, close AS ema_slow
    FROM windowed
    WHERE n = 1
    UNION ALL
    SELECT
        bar.symbol,
        bar.n,
        atr_14 + (true_range - atr_14) / 14,
        avg_gain + (greatest(close - previous, 0) - avg_gain) / 14,
        avg_loss + (greatest(previous - close, 0) - avg_loss) / 14,
        ema_fast + (close - ema_fast) * 2 / 13,
        ema_slow + (close - ema_slow) * 2 / 76
    FROM smoothed JOIN windowed AS bar ON bar.symbol = smoothed.symbol AND bar.n = smoothed.n + 1
)
SELECT
    *,
    100 - 100 / (1 + avg_gain / (avg_loss + 1e-8)) AS rsi_14,
    CASE
        WHEN close > ema_fast AND ema_fast > ema_slow THEN 1
        WHEN close < ema_fast AND ema_fast < ema_slow THEN -1
        ELSE 0
    END AS trend_alignment,
    coalesce(n >= 20 AND isfinite(vix_level) AND isfinite(vix_change) AND isfinite(dist_to_vwap), false) AS complete
FROM windowed JOIN smoothed USING (symbol, n)
