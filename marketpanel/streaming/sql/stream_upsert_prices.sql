-- The current bars, with the delivery that each came from.
-- uses: current_bars
SELECT ticker, date, open, high, low, close, adj_close, volume, fetch_id, fetched_at
FROM current_bars
