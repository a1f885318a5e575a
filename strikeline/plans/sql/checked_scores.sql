SELECT desk_id, prob_up, target
FROM scores JOIN (${forward_labels}) USING (symbol, ts)
WHERE prob_up BETWEEN 0 AND 1 AND forward_return IS NOT NULL
