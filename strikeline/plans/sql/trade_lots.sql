SELECT DISTINCT trades.* REPLACE (coalesce(trades.lot_size, instruments.lot_size, 25) AS lot_size)
FROM trades LEFT JOIN instruments USING (symbol)
