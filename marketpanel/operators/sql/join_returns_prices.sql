-- Every delivery with the current returns of its ticker and date.
-- uses: finite_deliveries, daily_returns
SELECT ticker, date, fetch_id, d.open, d.high, d.low, d.close, d.adj_close, d.volume,
       return_1, return_5, return_10, return_21, return_42, return_63
FROM finite_deliveries d JOIN daily_returns USING (ticker, date)
