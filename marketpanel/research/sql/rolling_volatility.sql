-- The annualized deviation of the last 21 and 63 daily returns.
-- uses: daily_returns
SELECT ticker, date,
       CASE WHEN count(return_1) OVER last_21 = 21
            THEN stddev_samp(return_1) OVER last_21 * sqrt(252) END AS volatility_21,
       CASE WHEN count(return_1) OVER last_63 = 63
            THEN stddev_samp(return_1) OVER last_63 * sqrt(252) END AS volatility_63
FROM daily_returns
WINDOW last_21 AS (PARTITION BY ticker ORDER BY date ROWS 20 PRECEDING),
       last_63 AS (PARTITION BY ticker ORDER BY date ROWS 62 PRECEDING)
