WITH chain AS (
    SELECT snapshot_id, desk_id, lag(snapshot_id) OVER (PARTITION BY desk_id ORDER BY snapshot_id) AS previous_id
    FROM (${parsed_documents})
    WHERE complete
),
standing AS (
    SELECT snapshot_id AS shown_in, ticker, direction, contract
    FROM (${snapshots_flatten})
    WHERE ticker IS NOT NULL
    QUALIFY position = min(position) OVER (PARTITION BY snapshot_id, ticker)
)
SELECT
    snapshot_id,
    ticker,
    desk_id,
    CASE
        WHEN was.shown_in IS NULL THEN 'added'
        WHEN now.shown_in IS NULL THEN 'removed'
        WHEN was.direction IS DISTINCT FROM now.direction THEN 'flipped'
        WHEN was.contract IS DISTINCT FROM now.contract THEN 'rolled'
    END AS change,
    was.direction AS old_direction, now.direction AS new_direction,
    was.contract AS old_contract, now.contract AS new_contract
FROM (SELECT * FROM chain JOIN standing ON shown_in = snapshot_id) AS now
FULL JOIN (SELECT * FROM chain JOIN standing ON shown_in = previous_id) AS was USING (snapshot_id, desk_id, ticker)
WHERE change IS NOT NULL
