WITH checked AS (
    SELECT snapshot_id, position, desk_id, ticker, [
        CASE WHEN ticker || direction || contract IS NULL OR spot + confidence + option_entry + option_target
            + option_stop + lot_size + required_lots + required_qty + capital_required + gross_profit
            + total_taxes_fees + net_profit IS NULL THEN 'missing_field' END,
        CASE WHEN confidence < 54 THEN 'noise_band' END,
        CASE WHEN direction = 'BULLISH' AND contract NOT LIKE '% CE'
            OR direction = 'BEARISH' AND contract NOT LIKE '% PE' THEN 'wrong_side' END,
        CASE WHEN required_qty <> required_lots * lot_size THEN 'quantity' END,
        CASE WHEN abs(total_taxes_fees - 47.2 - 0.0025505214 * capital_required) > 0.015 THEN 'fees' END,
        CASE WHEN abs(net_profit - gross_profit + total_taxes_fees) > 0.015 THEN 'net' END,
        CASE WHEN net_profit < 2000 THEN 'under_target' END,
        CASE WHEN confidence > lag(confidence) OVER (PARTITION BY snapshot_id ORDER BY position) THEN 'order' END,
        CASE WHEN count(ticker) OVER (PARTITION BY snapshot_id, ticker ORDER BY position) > 1 THEN 'repeated_ticker' END
    ] AS broken
    FROM (${snapshots_flatten})
)
SELECT snapshot_id, position, unnest(list_filter(broken, lambda name: name IS NOT NULL)) AS rule, desk_id, ticker
FROM checked
