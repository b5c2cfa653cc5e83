-- Historical value at risk and expected shortfall over the last 250 returns.
-- uses: daily_returns
WITH histories AS (
  SELECT ticker, date, return_1, list_sort(list(return_1) OVER earlier) AS history
  FROM daily_returns
  WHERE return_1 IS NOT NULL
  WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
), tails AS (
  SELECT *, history[:(len(history) + 19) // 20] AS tail FROM histories WHERE len(history) >= 100
)
SELECT ticker, date, return_1, -tail[-1] AS var_95, -list_avg(tail) AS shortfall_95,
       tail[-1] - return_1 > 1e-12 AS breach
FROM tails
