WITH documents AS (${parsed_documents}),
desks AS (
    SELECT
        desk_id, count(*) AS n_snapshots, count(*) FILTER (state = 'error') AS n_errors,
        arg_max(state, snapshot_id) AS state, max(snapshot_id) FILTER (state <> 'error') AS last_good_id
    FROM documents
    GROUP BY desk_id
)
SELECT
    desks.*, last_sync, CASE WHEN complete THEN coalesce(len(signals), 0) END AS n_signals, signals[1].ticker AS top_ticker
FROM desks LEFT JOIN documents ON snapshot_id = last_good_id
