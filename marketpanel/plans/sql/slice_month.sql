-- The returns of March 2024.
-- uses: daily_returns
SELECT * FROM daily_returns WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
