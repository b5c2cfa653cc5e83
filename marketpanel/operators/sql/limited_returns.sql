-- The known daily returns, limited to [-0.2, 0.2].
-- uses: daily_returns
SELECT ticker, date, least(greatest(return_1, -0.2e0), 0.2e0) AS return_1
FROM daily_returns
WHERE daily_returns.return_1 IS NOT NULL
