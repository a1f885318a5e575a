WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS position,
        count(*) OVER (PARTITION BY symbol) * 85 // 100 AS n_train
    FROM (${feature_table_build})
)
SELECT
    symbol, ts, position,
    CASE WHEN position < n_train THEN 'train' WHEN position < n_train + 3 THEN 'purged' ELSE 'test' END AS split,
    [log_return, atr_14, rsi_14, vix_level, vix_change, squeeze_factor, obv_slope, dist_to_vwap, trend_alignment]
        AS features,
    target
FROM numbered
