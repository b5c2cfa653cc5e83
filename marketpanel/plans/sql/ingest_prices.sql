-- The newest deliveries of today's members, from 2010 until the run date.
-- uses: latest_deliveries, current_members
SELECT ticker, date, open, high, low, close, adj_close, volume,
       year(date)::INT AS year, month(date)::INT AS month
FROM latest_deliveries
WHERE ticker IN (SELECT ticker FROM current_members)
  AND date >= DATE '2010-01-01' AND date < DATE '2024-08-09'
