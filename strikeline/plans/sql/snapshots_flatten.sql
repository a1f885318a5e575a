WITH listed AS (
    SELECT *, unnest(signals) AS signal, generate_subscripts(signals, 1) AS place FROM (${parsed_documents})
)
SELECT
    snapshot_id,
    CAST(place AS INTEGER) AS position,
    desk_id,
    CASE WHEN regexp_full_match(last_sync, '\d{4}-\d\d-\d\d \d\d:\d\d IST')
        THEN try_strptime(last_sync, '%Y-%m-%d %H:%M IST') END AS run_ts,
    unnest(signal, recursive := true)
FROM listed
