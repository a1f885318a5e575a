SELECT DISTINCT *
FROM ticks
WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0 AND size >= 0
