-- The returns beside the factors of the same date.
-- uses: daily_returns, daily_factors
SELECT daily_returns.*, mkt_rf, smb, hml, rmw, cma, year(date)::INT AS year
FROM daily_returns LEFT JOIN daily_factors USING (date)
