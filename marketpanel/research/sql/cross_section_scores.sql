-- The one-month return, winsorized and standardized per day.
-- uses: daily_returns
WITH winsorized AS (
  SELECT ticker, date,
         least(greatest(return_21, quantile_cont(return_21, 0.01) OVER (PARTITION BY date)),
               quantile_cont(return_21, 0.99) OVER (PARTITION BY date)) AS clipped
  FROM daily_returns
  WHERE return_21 IS NOT NULL
)
SELECT *, CASE WHEN min(clipped) OVER market < max(clipped) OVER market
               THEN (clipped - avg(clipped) OVER market) / stddev_samp(clipped) OVER market
          END AS z_score
FROM winsorized
WINDOW market AS (PARTITION BY date)
