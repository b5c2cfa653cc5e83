-- The filled close over that of 1 to 63 rows earlier.
-- uses: forward_fill_close
SELECT ticker, date,
       filled_close / nullif(lag(filled_close, 1) OVER history, 0) AS ratio_1,
       filled_close / nullif(lag(filled_close, 5) OVER history, 0) AS ratio_5,
       filled_close / nullif(lag(filled_close, 10) OVER history, 0) AS ratio_10,
       filled_close / nullif(lag(filled_close, 21) OVER history, 0) AS ratio_21,
       filled_close / nullif(lag(filled_close, 42) OVER history, 0) AS ratio_42,
       filled_close / nullif(lag(filled_close, 63) OVER history, 0) AS ratio_63
FROM forward_fill_close
WINDOW history AS (PARTITION BY ticker ORDER BY date)
