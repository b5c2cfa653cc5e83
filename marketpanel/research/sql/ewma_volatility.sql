-- The exponentially weighted volatility, with the recursion written as a sum.
-- uses: daily_returns
WITH steps AS (
  SELECT ticker, date, return_1, row_number() OVER (PARTITION BY ticker ORDER BY date) AS step
  FROM daily_returns
  WHERE return_1 IS NOT NULL
)
SELECT ticker, date,
       sqrt(252 * pow(0.94e0, step) * sum(
         CASE WHEN step = 1 THEN 1 ELSE 0.06e0 END * return_1 * return_1 / pow(0.94e0, step)
       ) OVER (PARTITION BY ticker ORDER BY date)) AS volatility
FROM steps
