-- Spearman's correlation of each trailing return with the next one.
-- uses: daily_returns
WITH days AS (
  SELECT date, [return_1, return_5, return_10, return_21, return_42, return_63] AS signals,
         round(lead(return_1) OVER (PARTITION BY ticker ORDER BY date), 12) AS outcome
  FROM daily_returns
), pairs AS (
  SELECT date, unnest([1, 5, 10, 21, 42, 63]) AS horizon,
         round(unnest(signals), 12) AS signal, outcome
  FROM days
), ranked AS (
  SELECT date, horizon,
         rank() OVER (PARTITION BY date, horizon ORDER BY signal)
           + (count(*) OVER (PARTITION BY date, horizon, signal) - 1) / 2 AS x,
         rank() OVER (PARTITION BY date, horizon ORDER BY outcome)
           + (count(*) OVER (PARTITION BY date, horizon, outcome) - 1) / 2 AS y
  FROM pairs
  WHERE signal IS NOT NULL AND outcome IS NOT NULL
)
SELECT date, horizon, count(*) AS ticker_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y)
            THEN round(corr(x, y), 12) END AS rank_correlation
FROM ranked
GROUP BY ALL
HAVING count(*) >= 5
