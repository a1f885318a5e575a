SELECT
    symbol,
    count(*) AS n_clean,
    count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'train' AND target = 1) AS n_up,
    count(*) FILTER (split = 'train' AND target = 0) AS n_down,
    n_up > 0 AND n_down > 0 AS trainable
FROM (${purged_split})
GROUP BY symbol
