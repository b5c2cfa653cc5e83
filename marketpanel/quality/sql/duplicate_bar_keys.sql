-- The tickers and dates delivered more than once.
-- uses: finite_deliveries
SELECT ticker, date, count(*) AS row_count, count(DISTINCT fetch_id) AS download_count,
       count(DISTINCT (open, high, low, close, adj_close, volume)) AS variant_count,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM finite_deliveries
WHERE ticker IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
