SELECT
    *,
    CAST(count(*) OVER w AS INTEGER) AS n_returns,
    stddev_samp(log_return) OVER w * sqrt(252 * 75) AS sigma
FROM (${feature_table_build})
WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS 199 PRECEDING)
