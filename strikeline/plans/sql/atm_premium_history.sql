WITH spots AS (SELECT symbol, ts, close AS spot, sigma FROM (${feature_volatility}) WHERE sigma IS NOT NULL),
to_price AS (SELECT *, unnest(['CE', 'PE']) AS option_type FROM (${atm_terms}))
SELECT
    symbol, ts, spot, sigma, strike,
    max(premium) FILTER (option_type = 'CE') AS call_premium,
    max(premium) FILTER (option_type = 'PE') AS put_premium
FROM (${black_scholes})
GROUP BY ALL
