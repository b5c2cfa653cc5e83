-- Covariance and correlation of each two members of a list.
-- uses: current_members, limited_returns
WITH listed AS (
  SELECT list_id, ticker, date, return_1 FROM current_members JOIN limited_returns USING (ticker)
)
SELECT list_id, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS day_count,
       covar_samp(a.return_1, b.return_1) AS covariance,
       CASE WHEN min(a.return_1) < max(a.return_1) AND min(b.return_1) < max(b.return_1)
            THEN corr(a.return_1, b.return_1) END AS correlation
FROM listed a JOIN listed b USING (list_id, date)
WHERE a.ticker < b.ticker
GROUP BY ALL
HAVING count(*) >= 60
