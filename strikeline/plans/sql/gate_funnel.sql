SELECT
    desk_id, CAST(ts AS DATE) AS session, status, count(*) AS n_scores, count(DISTINCT symbol) AS n_symbols,
    count(*) / sum(count(*)) OVER (PARTITION BY desk_id, session) AS share
FROM (${judged_scores})
GROUP BY desk_id, session, status
