SELECT
    CASE grouping(trade_date, desk_id) WHEN 0 THEN 'desk_day' WHEN 1 THEN 'day' ELSE 'all' END AS level,
    trade_date, desk_id, count(*) AS n_trades, sum(buy_turnover) AS buy_turnover, sum(stt) AS stt, sum(gst) AS gst,
    sum(total_fees) AS total_fees, sum(net_profit) AS net_profit, sum(total_fees) / sum(gross_profit) AS fee_share
FROM (${trade_costs})
JOIN (SELECT DISTINCT trade_id, desk_id, CAST(ts AS DATE) AS trade_date FROM trades) USING (trade_id)
GROUP BY ROLLUP (trade_date, desk_id)
HAVING count(*) > 0
