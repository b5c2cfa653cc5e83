-- Each ticker's latest close and the one before it.
-- uses: current_bars
SELECT ticker, date, close, lag(date) OVER history AS previous_date,
       lag(close) OVER history AS previous_close, close / nullif(previous_close, 0) - 1 AS change
FROM current_bars
WHERE close IS NOT NULL
WINDOW history AS (PARTITION BY ticker ORDER BY date)
QUALIFY date = max(date) OVER (PARTITION BY ticker)
