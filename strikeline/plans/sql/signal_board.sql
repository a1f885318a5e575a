WITH cards AS (
    SELECT
        document.snapshot_id, document.desk_id, state, last_sync, flat.* EXCLUDE (snapshot_id, desk_id),
        list_transform(
            [confidence, capital_required, total_taxes_fees, net_profit],
            lambda x: rtrim(rtrim(CAST(CAST(CAST(x AS VARCHAR) AS DECIMAL(38, 3)) AS VARCHAR), '0'), '.')
        ) AS plain
    FROM (${parsed_documents}) AS document
    LEFT JOIN (${snapshots_flatten}) AS flat ON flat.snapshot_id = document.snapshot_id AND state = 'signal'
),
priced AS (
    SELECT *, list_transform(
        list_transform(plain, lambda x: regexp_extract(x, '^(-?)(\d*?)(\d{1,3}(?:\.\d+)?)\z', ['sign', 'pairs', 'rest'])),
        lambda x: '₹' || x.sign || reverse(regexp_replace(reverse(x.pairs), '(\d\d?)', ',\1', 'g')) || x.rest
    ) AS money
    FROM cards
)
SELECT
    snapshot_id, coalesce(position, 0) AS card, desk_id, state, last_sync, ticker,
    CASE WHEN state = 'signal' THEN EXISTS (FROM instruments WHERE display_name = ticker) END AS is_index,
    direction || ' (' || plain[1] || '%)' AS direction_label,
    contract,
    required_lots || ' Lots (' || required_qty || ' Qty)' AS allocation_label,
    money[2] AS capital_text, money[3] AS fees_text, money[4] AS net_text, option_entry, option_target, option_stop
FROM priced
