-- The newest delivery of each ticker and date, unless it is empty.
-- uses: latest_deliveries
SELECT * FROM latest_deliveries
WHERE coalesce(open, high, low, close, adj_close, volume) IS NOT NULL
