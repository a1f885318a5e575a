WITH to_size AS (SELECT trade_id, lot_size, premium FROM (${trade_lots}))
SELECT * EXCLUDE (premium) FROM (${cheapest_plans})
