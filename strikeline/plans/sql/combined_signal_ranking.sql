SELECT
    desk_id, position, snapshot_id, ticker, direction, contract, confidence,
    row_number() OVER (ORDER BY confidence DESC NULLS LAST, desk_id, position) AS overall_rank,
    CASE WHEN ticker || direction IS NOT NULL THEN count(DISTINCT desk_id) OVER (PARTITION BY ticker, direction) END
        AS n_desks
FROM (${snapshots_flatten})
WHERE snapshot_id IN (SELECT max(snapshot_id) FROM (${parsed_documents}) WHERE complete GROUP BY desk_id)
