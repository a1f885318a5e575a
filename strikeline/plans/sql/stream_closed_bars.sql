-- For a feed that is read in time order.
SELECT *
FROM (${ticks_to_bars})
WHERE ts + INTERVAL 5 MINUTE <= (SELECT max(ts) - INTERVAL 10 MINUTE FROM (${valid_ticks}))
