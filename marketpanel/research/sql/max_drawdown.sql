-- Each ticker's deepest fall from a peak.
-- uses: current_bars
WITH falls AS (
  SELECT ticker, date, adj_close, max(adj_close) OVER (PARTITION BY ticker ORDER BY date) AS peak,
         1 - adj_close / peak AS drawdown
  FROM current_bars
  WHERE adj_close > 0
), deepest AS (
  SELECT * FROM falls
  QUALIFY max(drawdown) OVER (PARTITION BY ticker) BETWEEN 1e-300 AND drawdown + 1e-12
), troughs AS (
  SELECT ticker, min(date) AS trough_date, arg_min(peak, date) AS lost_peak
  FROM deepest
  GROUP BY ALL
)
SELECT ticker, max(drawdown) AS max_drawdown,
       min(date) FILTER (adj_close = lost_peak AND date <= trough_date) AS peak_date, trough_date,
       min(date) FILTER (adj_close >= lost_peak AND date > trough_date) AS recovery_date
FROM falls LEFT JOIN troughs USING (ticker)
GROUP BY ticker, trough_date
