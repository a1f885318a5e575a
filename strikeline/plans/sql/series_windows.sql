-- The indicators that need no recursion, for the distinct valid bars in "series".
WITH readings AS (${index_readings}),
framed AS (
    SELECT
        series.*,
        row_number() OVER w AS n,
        lag(close) OVER w AS previous,
        ln(lead(close, 3) OVER w / close) AS forward_return,
        vix_close AS vix_level,
        last_value(vix_close IGNORE NULLS) OVER w AS carried,
        CASE WHEN row_number() OVER w >= 20 THEN list(close) OVER (w ROWS 19 PRECEDING) END AS band,
        CASE WHEN row_number() OVER w > 20
            THEN sum(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) / 20 END AS mean_volume,
        CAST(sum(volume) OVER d AS BIGINT) AS session_volume,
        sum(close * volume) OVER d / (sum(volume) OVER d + 1e-8) AS vwap
    FROM series ASOF LEFT JOIN readings ON ts >= vix_ts
    WINDOW w AS (PARTITION BY symbol ORDER BY ts), d AS (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts)
),
derived AS (
    SELECT
        * EXCLUDE (band),
        ln(close / previous) AS log_return,
        greatest(high - low, abs(high - previous), abs(low - previous)) AS true_range,
        carried / nullif(lag(carried) OVER w, 0) - 1 AS vix_change,
        list_avg(band) AS bb_mid,
        list_stddev_samp(band) AS bb_std,
        list_stddev_samp(band) / (list_avg(band) + 1e-8) AS squeeze_factor,
        CAST(sum(coalesce(sign(close - previous), 0) * volume) OVER w AS BIGINT) AS obv,
        (close - vwap) / nullif(vwap, 0) AS dist_to_vwap,
        volume / nullif(mean_volume, 0) AS rvol,
        CASE WHEN forward_return > 0 THEN 1 ELSE 0 END AS target
    FROM framed
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT *, obv - lag(obv, 5) OVER (PARTITION BY symbol ORDER BY ts) AS obv_slope
FROM derived
