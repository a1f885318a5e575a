WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY desk_id ORDER BY prob_up) + (count(*) OVER (PARTITION BY desk_id, prob_up) - 1) / 2
            AS mid_rank
    FROM (SELECT unnest([desk_id, NULL]) AS desk_id, prob_up, target FROM (${checked_scores}))
)
SELECT
    desk_id,
    count(*) AS n_scores,
    avg(target) AS base_rate,
    avg((prob_up - target) ** 2) AS brier,
    avg(-ln(greatest(CASE target WHEN 1 THEN prob_up ELSE 1 - prob_up END, 1e-6))) AS log_loss,
    (sum(mid_rank * target) - sum(target) * (sum(target) + 1) / 2) / nullif(sum(target) * sum(1 - target), 0) AS auc
FROM ranked
GROUP BY desk_id
