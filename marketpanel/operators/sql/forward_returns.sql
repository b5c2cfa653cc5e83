-- The trailing returns beside those of the rows that follow.
-- uses: daily_returns
SELECT ticker, date, return_1, return_5, return_10, return_21, return_42, return_63,
       lead(return_1, 1) OVER history AS forward_1,
       lead(return_5, 5) OVER history AS forward_5,
       lead(return_21, 21) OVER history AS forward_21,
       lead(date, 21) OVER history AS known_on
FROM daily_returns
WINDOW history AS (PARTITION BY ticker ORDER BY date)
