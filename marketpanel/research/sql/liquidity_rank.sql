-- All tickers ranked each month by traded value.
-- uses: current_bars
WITH traded AS (
  SELECT year(date)::INT AS year, month(date)::INT AS month, ticker,
         count(*) AS bar_count, sum(close * volume) AS traded_value
  FROM current_bars
  WHERE close > 0 AND volume >= 0
  GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY year, month ORDER BY round(traded_value, 2) DESC) AS place,
       traded_value / nullif(sum(traded_value) OVER (PARTITION BY year, month), 0) AS share
FROM traded
