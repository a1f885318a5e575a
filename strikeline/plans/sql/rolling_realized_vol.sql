SELECT symbol, ts, n_returns, sigma FROM (${feature_volatility})
