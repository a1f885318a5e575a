WITH newest AS MATERIALIZED (
    SELECT *
    FROM (${judged_scores})
    WHERE status NOT IN ('bad_score', 'no_features')
    QUALIFY row_number() OVER (PARTITION BY desk_id, symbol ORDER BY ts DESC, score_id DESC) = 1
),
positions AS (SELECT * EXCLUDE (ts) FROM newest WHERE status = 'signal'),
moves AS MATERIALIZED (SELECT symbol, ts, forward_return FROM (${feature_table_build})),
scenarios AS (SELECT DISTINCT desk_id, ts FROM positions JOIN moves USING (symbol)),
to_price AS (
    SELECT
        desk_id, symbol, ts, required_qty, premium AS paid, spot * exp(coalesce(forward_return, 0)) AS spot,
        strike, time_to_expiry, risk_free_rate, sigma, option_type
    FROM positions JOIN scenarios USING (desk_id) LEFT JOIN moves USING (symbol, ts)
),
losses AS MATERIALIZED (SELECT desk_id, symbol, ts, required_qty * (paid - premium) AS loss FROM (${black_scholes})),
together AS (
    SELECT desk_id, count(*) AS n_scenarios, list(loss ORDER BY loss DESC)[:(count(*) + 99) // 100] AS tail
    FROM (SELECT desk_id, sum(loss) AS loss FROM losses GROUP BY desk_id, ts)
    GROUP BY desk_id
),
alone AS (
    SELECT desk_id, symbol, list_avg(list(loss ORDER BY loss DESC)[:(count(*) + 99) // 100]) AS shortfall
    FROM losses
    GROUP BY ALL
)
SELECT
    desk_id, count(*) AS n_positions, n_scenarios, sum(required_qty * premium) AS capital, tail[1] AS worst_loss,
    tail[-1] AS value_at_risk, list_avg(tail) AS expected_shortfall, sum(shortfall) AS standalone_shortfall
FROM positions JOIN alone USING (desk_id, symbol) JOIN together USING (desk_id)
GROUP BY ALL
