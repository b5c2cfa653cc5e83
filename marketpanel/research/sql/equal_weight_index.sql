-- Each list's equal-weighted daily return and chained level.
-- uses: current_members, daily_returns
WITH days AS (
  SELECT list_id, date, count(*) AS member_count, count(*) FILTER (return_1 > 0) AS advancers,
         count(*) FILTER (return_1 < 0) AS decliners, avg(return_1) AS index_return
  FROM current_members JOIN daily_returns USING (ticker)
  WHERE abs(round(return_1, 10)) < 0.4e0
  GROUP BY ALL
)
SELECT *, 100 * exp(sum(ln(1 + index_return)) OVER (PARTITION BY list_id ORDER BY date)) AS level
FROM days
