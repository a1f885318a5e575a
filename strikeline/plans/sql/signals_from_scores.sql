SELECT
    score_id, desk_id, symbol, ts,
    row_number() OVER (PARTITION BY desk_id, ts ORDER BY confidence DESC, universe_order NULLS LAST, score_id)
        AS signal_rank,
    * EXCLUDE (score_id, desk_id, symbol, ts, status, universe_order)
FROM (${published_scores})
WHERE status = 'signal'
