-- Each symbol's champion, from the held-out forecasts of both kinds of model in "rival_scores".
WITH losses AS (
    SELECT
        symbol,
        CAST(ts AS DATE) AS session,
        -ln(if(target = 1, own_prob, 1 - own_prob)) AS own,
        -ln(if(target = 1, pooled_prob, 1 - pooled_prob)) AS pooled
    FROM rival_scores
),
means AS (
    SELECT
        symbol,
        count(*) AS n_test,
        count(DISTINCT session) AS n_sessions,
        avg(own) AS own_log_loss,
        avg(pooled) AS pooled_log_loss,
        avg(pooled - own) AS advantage
    FROM losses
    GROUP BY symbol
),
residuals AS (
    SELECT symbol, sum(pooled - own - advantage) AS residual FROM losses JOIN means USING (symbol) GROUP BY symbol, session
),
spreads AS (SELECT symbol, sum(residual * residual) AS squares FROM residuals GROUP BY symbol)
SELECT
    means.*,
    sqrt(squares * n_sessions / nullif(n_sessions - 1, 0)) / n_test AS standard_error,
    if(advantage > 2 * standard_error, 'own', 'pooled') AS champion
FROM means JOIN spreads USING (symbol)
