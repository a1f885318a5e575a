WITH entries AS MATERIALIZED (SELECT * FROM (${judged_scores}) WHERE status = 'signal'),
to_price AS (
    SELECT
        score_id, premium AS entry_premium, bar.ts AS exit_ts, close AS spot,
        strike, time_to_expiry, risk_free_rate, sigma, option_type
    FROM entries JOIN (${valid_bars}) AS bar
        ON bar.symbol = entries.symbol AND CAST(bar.ts AS DATE) = CAST(entries.ts AS DATE) AND bar.ts > entries.ts
),
exits AS (
    SELECT
        score_id, exit_ts, premium AS exit_premium,
        CASE
            WHEN premium >= entry_premium * 1.1e0 THEN 'target'
            WHEN premium <= entry_premium * 0.85e0 THEN 'stop'
            WHEN exit_ts = max(exit_ts) OVER (PARTITION BY score_id) THEN 'session_end'
        END AS outcome,
        CAST(row_number() OVER (PARTITION BY score_id ORDER BY exit_ts) AS INTEGER) AS bars_held
    FROM (${black_scholes})
)
SELECT
    score_id, premium AS entry_premium, coalesce(outcome, 'no_bars') AS outcome, exit_ts, exit_premium,
    coalesce(bars_held, 0) AS bars_held
FROM entries LEFT JOIN (SELECT * FROM exits WHERE outcome IS NOT NULL) USING (score_id)
QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY exit_ts) = 1
