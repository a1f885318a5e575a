WITH long AS (
    UNPIVOT (SELECT * REPLACE (CAST(trend_alignment AS DOUBLE) AS trend_alignment) FROM (${feature_table_build}))
    ON log_return, atr_14, rsi_14, vix_level, vix_change, squeeze_factor, obv_slope, dist_to_vwap, trend_alignment
    INTO NAME feature VALUE x
)
SELECT
    symbol, feature, count(*) AS n_rows, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    CASE WHEN std_value >= 1e-9 AND stddev_samp(forward_return) >= 1e-9 THEN corr(x, forward_return) END AS correlation
FROM long
GROUP BY symbol, feature
