SELECT
    desk_id, CAST(least(floor(20 * prob_up), 19) AS INTEGER) AS bin, count(*) AS n_scores,
    CAST(sum(target) AS BIGINT) AS n_up, avg(prob_up) AS mean_prob, avg(target) AS up_rate
FROM (${checked_scores})
GROUP BY desk_id, bin
