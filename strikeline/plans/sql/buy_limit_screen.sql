WITH to_price AS (
    SELECT
        contract_id, spot, strike, time_to_expiry, option_type, 0.065e0 AS risk_free_rate, realized.sigma,
        realized.ts AS vol_ts, CASE WHEN isfinite(market_premium) AND market_premium > 0 THEN market_premium END AS quote
    FROM option_contracts AS contract
    ASOF LEFT JOIN (${rolling_realized_vol}) AS realized ON contract.symbol = realized.symbol AND contract.ts >= realized.ts
)
SELECT
    contract_id, vol_ts, sigma AS realized_vol, premium AS fair_value, premium - quote AS edge,
    CASE
        WHEN sigma IS NULL THEN 'no_volatility'
        WHEN premium IS NULL THEN 'invalid_contract'
        WHEN quote IS NULL THEN 'no_quote'
        WHEN quote <= premium + 1e-9 THEN 'within_limit'
        ELSE 'above_limit'
    END AS status
FROM (${black_scholes})
