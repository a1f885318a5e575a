-- Every judged score in its published form, whatever its status.
SELECT
    score_id, desk_id, symbol, ts, status, universe_order, ticker, round_even(spot, 2) AS spot, direction,
    strike || ' ' || option_type AS contract,
    round_even(100 * confidence, 1) AS confidence,
    round_even(premium, 1) AS option_entry,
    round_even(premium * 1.1e0, 1) AS option_target,
    round_even(premium * 0.85e0, 1) AS option_stop,
    lot_size, required_lots, required_qty, capital_required, gross_profit, total_taxes_fees, net_profit
FROM (${judged_scores})
