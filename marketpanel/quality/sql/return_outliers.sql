-- Daily returns more than ten median absolute deviations from the median.
-- uses: daily_returns
WITH centered AS (
  SELECT ticker, date, return_1, return_1 - median(return_1) OVER (PARTITION BY ticker) AS deviation
  FROM daily_returns
  WHERE return_1 IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY ticker) >= 30
)
SELECT ticker, date, return_1, median(abs(deviation)) OVER (PARTITION BY ticker) AS mad,
       deviation / nullif(mad, 0) AS score
FROM centered
QUALIFY abs(score) > 10
