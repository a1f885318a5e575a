WITH newest AS (
    SELECT *
    FROM (${published_scores})
    WHERE status NOT IN ('bad_score', 'no_features')
    QUALIFY row_number() OVER (PARTITION BY desk_id, symbol ORDER BY ts DESC, score_id DESC) = 1
)
SELECT
    desk_id, symbol, ts, score_id,
    row_number() OVER (PARTITION BY desk_id ORDER BY confidence DESC, universe_order NULLS LAST, score_id) AS signal_rank,
    * EXCLUDE (score_id, desk_id, symbol, ts, status, universe_order)
FROM newest
WHERE status = 'signal'
