-- The steps in the ratio of adjusted close to close.
-- uses: current_bars
SELECT ticker, date, lag(date) OVER history AS previous_date,
       adj_close / close / lag(adj_close / close) OVER history AS step,
       CASE WHEN step > 1.22e0 OR step < 0.82e0 THEN 'split' ELSE 'dividend' END AS kind,
       close / lag(close) OVER history - 1 AS close_change,
       adj_close / lag(adj_close) OVER history - 1 AS adjusted_change
FROM current_bars
WHERE close > 0 AND adj_close > 0
WINDOW history AS (PARTITION BY ticker ORDER BY date)
QUALIFY abs(step - 1) > 0.002e0
