WITH objects AS (
    SELECT DISTINCT
        snapshot_id, desk_id, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS body
    FROM signal_snapshots
)
SELECT
    snapshot_id,
    desk_id,
    body IS NOT NULL AS complete,
    json_extract_string(body, '/meta/timestamp_ist') AS last_sync,
    from_json(json_extract(body, '/signals'), '[{
        "ticker": "VARCHAR", "spot": "DOUBLE", "direction": "VARCHAR", "contract": "VARCHAR", "confidence": "DOUBLE",
        "option_entry": "DOUBLE", "option_target": "DOUBLE", "option_stop": "DOUBLE", "lot_size": "BIGINT",
        "execution_plan": {
            "required_lots": "BIGINT", "required_qty": "BIGINT", "capital_required": "DOUBLE",
            "gross_profit": "DOUBLE", "total_taxes_fees": "DOUBLE", "net_profit": "DOUBLE"
        }
    }]') AS signals,
    CASE
        WHEN json_type(body, '/meta') IS DISTINCT FROM 'OBJECT' THEN 'error'
        WHEN len(signals) > 0 THEN 'signal'
        ELSE 'empty'
    END AS state
FROM objects
