SELECT
    trade_id,
    lots * lot_size AS qty,
    premium * qty AS buy_turnover,
    1.1e0 * buy_turnover AS sell_turnover,
    40e0 AS brokerage,
    0.0015 * sell_turnover AS stt,
    0.0003503 * (buy_turnover + sell_turnover) AS exchange_fee,
    0.000001 * (buy_turnover + sell_turnover) AS regulator_fee,
    0.00003 * buy_turnover AS stamp_duty,
    0.18 * (brokerage + exchange_fee + regulator_fee) AS gst,
    brokerage + stt + exchange_fee + regulator_fee + stamp_duty + gst AS total_fees,
    sell_turnover - buy_turnover AS gross_profit,
    gross_profit - total_fees AS net_profit
FROM (${trade_lots})
WHERE isfinite(premium) AND premium > 0 AND lots > 0 AND lot_size > 0
