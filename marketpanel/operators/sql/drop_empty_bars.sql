-- The deliveries that have at least one finite measure.
-- uses: finite_deliveries
SELECT ticker, date, open, high, low, close, adj_close, volume, fetch_id, fetched_at
FROM finite_deliveries
WHERE coalesce(open, high, low, close, adj_close, volume) IS NOT NULL
