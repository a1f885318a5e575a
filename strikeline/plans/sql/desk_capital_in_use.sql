WITH traded AS MATERIALIZED (
    SELECT desk_id, symbol, direction, ts AS entry_ts, exit_ts, entry_premium * required_qty AS capital
    FROM (${signal_exit_outcomes}) JOIN (${signals_from_scores}) USING (score_id)
    WHERE exit_ts IS NOT NULL
),
moments AS (SELECT desk_id, entry_ts AS ts FROM traded UNION SELECT desk_id, exit_ts FROM traded)
SELECT
    desk_id, ts,
    count(*) FILTER (entry_ts = ts) AS n_opened,
    count(*) FILTER (exit_ts = ts) AS n_closed,
    count(*) FILTER (ts < exit_ts) AS n_open,
    count(DISTINCT symbol) FILTER (ts < exit_ts) AS n_symbols,
    coalesce(sum(capital) FILTER (ts < exit_ts), 0) AS capital_in_use,
    coalesce(sum(capital) FILTER (ts < exit_ts AND direction = 'BULLISH'), 0) AS bullish_capital
FROM moments JOIN traded USING (desk_id)
WHERE ts BETWEEN entry_ts AND exit_ts
GROUP BY desk_id, ts
