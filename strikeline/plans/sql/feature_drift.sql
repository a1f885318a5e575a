WITH observed AS MATERIALIZED (
    SELECT
        symbol, ts, split = 'train' AS trains, unnest(features) AS value,
        unnest([
            'log_return', 'atr_14', 'rsi_14', 'vix_level', 'vix_change', 'squeeze_factor', 'obv_slope', 'dist_to_vwap',
            'trend_alignment'
        ]) AS feature
    FROM (${purged_split})
    WHERE split != 'purged'
),
shares AS MATERIALIZED (
    SELECT *, cume_dist() OVER (PARTITION BY symbol, feature, trains ORDER BY value) AS share FROM observed
),
compared AS (
    SELECT
        own.*, own.share - coalesce(other.share, 0) AS lead,
        own.value + 1e-9 < min(own.value) FILTER (own.trains) OVER series
            OR own.value > max(own.value) FILTER (own.trains) OVER series + 1e-9 AS outside
    FROM shares AS own ASOF LEFT JOIN shares AS other
        ON own.symbol = other.symbol AND own.feature = other.feature AND own.trains = (NOT other.trains)
        AND own.value + 1e-9 >= other.value
    WINDOW series AS (PARTITION BY own.symbol, own.feature)
)
SELECT
    symbol, feature, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
    max(lead) AS distance, count(*) FILTER (outside) AS n_outside, arg_max(outside, ts) AS latest_outside
FROM compared
GROUP BY symbol, feature
HAVING n_train > 0 AND n_test > 0
