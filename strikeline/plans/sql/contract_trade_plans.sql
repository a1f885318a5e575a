WITH to_size AS (
    SELECT
        contract_id,
        round_even(premium, 1) AS option_entry,
        round_even(premium * 1.1e0, 1) AS option_target,
        round_even(premium * 0.85e0, 1) AS option_stop,
        coalesce(lot_size, 25) AS lot_size,
        premium
    FROM (${option_premiums}) JOIN option_contracts USING (contract_id) LEFT JOIN instruments USING (symbol)
    WHERE premium IS NOT NULL
)
SELECT * EXCLUDE (premium) FROM (${cheapest_plans})
