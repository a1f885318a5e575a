-- Adds the plan columns to the rows of "to_size" by trying every number of lots.
WITH tried AS (
    SELECT
        *,
        premium * (n_lots * lot_size) AS bought,
        1.1e0 * bought AS sold,
        1.18 * (40 + 0.0003513 * (bought + sold)) + 0.0015 * sold + 0.00003 * bought AS fees
    FROM (
        SELECT *, unnest(range(1, 501)) AS n_lots
        FROM (SELECT DISTINCT premium, lot_size FROM to_size WHERE isfinite(premium) AND premium > 0 AND lot_size > 0)
    )
),
cheapest AS (
    SELECT * FROM tried WHERE sold - bought - fees >= 2000 QUALIFY n_lots = min(n_lots) OVER (PARTITION BY premium, lot_size)
)
SELECT
    to_size.*,
    n_lots AS required_lots,
    n_lots * lot_size AS required_qty,
    round_even(bought, 2) AS capital_required,
    round_even(sold - bought, 2) AS gross_profit,
    round_even(fees, 2) AS total_taxes_fees,
    round_even(sold - bought - fees, 2) AS net_profit
FROM to_size LEFT JOIN cheapest USING (premium, lot_size)
