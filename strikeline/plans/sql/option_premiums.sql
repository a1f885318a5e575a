WITH to_price AS (SELECT * FROM option_contracts)
SELECT contract_id, basis, premium FROM (${black_scholes})
