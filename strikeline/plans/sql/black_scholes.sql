-- Adds basis and premium to the rows of "to_price". The normal distribution is Marsaglia's (2004) series.
WITH classed AS (
    SELECT
        *,
        CASE WHEN option_type = 'CE' THEN 1 ELSE -1 END AS side,
        CASE
            WHEN isfinite(spot + strike + time_to_expiry + risk_free_rate + sigma) IS NOT TRUE THEN 'invalid'
            WHEN sigma <= 0 OR time_to_expiry <= 0 THEN 'intrinsic'
            WHEN spot <= 0 OR strike <= 0 THEN 'invalid'
        END AS special
    FROM to_price
),
distances AS (
    SELECT *, CASE WHEN special IS NULL THEN list_transform([1, -1], lambda half:
        side * (ln(spot / strike) + (risk_free_rate + half * sigma * sigma / 2) * time_to_expiry)
            / (sigma * sqrt(time_to_expiry))
    ) END AS d
    FROM classed
),
chances AS (
    SELECT *, list_transform(d, lambda x: CASE
        WHEN abs(x) > 8.3 THEN (1 + sign(x)) / 2
        ELSE 0.5 + x * exp(-x * x / 2) / sqrt(2 * pi())
            * list_reduce(CAST(range(301, 1, -2) AS DOUBLE[]), lambda total, odd: 1 + total * x * x / odd, 1e0)
    END) AS phi
    FROM distances
),
valued AS (
    SELECT *, side * (spot * phi[1] - strike * exp(-risk_free_rate * time_to_expiry) * phi[2]) AS worth FROM chances
)
SELECT
    * EXCLUDE (side, special, d, phi, worth),
    coalesce(special, CASE WHEN worth < 2 THEN 'floor' ELSE 'model' END) AS basis,
    CASE
        WHEN special = 'intrinsic' THEN greatest(0, side * (spot - strike))
        WHEN special IS NULL THEN greatest(2, worth)
    END AS premium
FROM valued
