-- The rows per month that publishing the bars, deliveries and factors delivers.
-- uses: current_bars, daily_factors
SELECT zone, dataset, year(date)::INT AS year, month(date)::INT AS month,
       count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM (
  SELECT 'processed' AS zone, 'prices' AS dataset, date FROM current_bars
  UNION ALL SELECT 'unprocessed', 'prices', date FROM price_bars WHERE date IS NOT NULL
  UNION ALL SELECT 'unprocessed', 'factors', date FROM daily_factors
)
GROUP BY ALL
