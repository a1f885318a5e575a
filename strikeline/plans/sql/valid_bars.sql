SELECT DISTINCT *
FROM bars
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    AND least(open, high, low, close) > 0 AND volume >= 0
