SELECT DISTINCT
    snapshot_id,
    desk_id,
    CASE
        WHEN regexp_full_match(coalesce(body, ''), '\s*') THEN 'no_body'
        WHEN NOT regexp_matches(body, '^\s*\{') THEN 'not_an_object'
        WHEN NOT complete THEN 'malformed'
        ELSE 'no_meta'
    END AS problem,
    CAST(length(body) AS INTEGER) AS n_chars
FROM (${parsed_documents}) JOIN signal_snapshots USING (snapshot_id, desk_id)
WHERE state = 'error'
