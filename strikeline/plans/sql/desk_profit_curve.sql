WITH traded AS (
    SELECT
        desk_id, CAST(ts AS DATE) AS session, outcome,
        entry_premium * required_qty AS bought,
        exit_premium * required_qty AS sold,
        1.18 * (40 + 0.0003513 * (bought + sold)) + 0.0015 * sold + 0.00003 * bought AS fees
    FROM (${signal_exit_outcomes}) JOIN (${signals_from_scores}) USING (score_id)
    WHERE exit_ts IS NOT NULL
),
daily AS (
    SELECT
        desk_id, session, count(*) AS n_trades,
        count(*) FILTER (outcome = 'target') AS n_targets, count(*) FILTER (outcome = 'stop') AS n_stops,
        sum(bought) AS buy_turnover, sum(fees) AS total_fees, sum(sold - bought - fees) AS net_profit,
        sum(sum(sold - bought - fees)) OVER (PARTITION BY desk_id ORDER BY session) AS cumulative_profit
    FROM traded
    GROUP BY desk_id, session
)
SELECT
    *, greatest(max(cumulative_profit) OVER (PARTITION BY desk_id ORDER BY session), 0) - cumulative_profit AS drawdown
FROM daily
