-- Today's bars for April to July 2024, and those of 2024-07-01 elsewhere.
-- uses: current_bars, current_bars(price_bars = bars_before_july) AS old_bars
SELECT ticker, date, open, high, low, close, adj_close, volume,
       year(date)::INT AS year, month(date)::INT AS month
FROM (
  SELECT * FROM current_bars WHERE date BETWEEN DATE '2024-04-01' AND DATE '2024-07-31'
  UNION ALL
  SELECT * FROM old_bars WHERE date NOT BETWEEN DATE '2024-04-01' AND DATE '2024-07-31'
)
