-- Each day's ten greatest gainers and losers.
-- uses: daily_returns
SELECT date, CASE WHEN return_1 > 0 THEN 'up' ELSE 'down' END AS side,
       (row_number() OVER (
          PARTITION BY date, return_1 > 0
          ORDER BY abs(round(return_1, 10)) DESC, ticker))::INT AS place,
       ticker, return_1
FROM daily_returns
WHERE return_1 <> 0
QUALIFY place <= 10
