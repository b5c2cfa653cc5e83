-- The distinct tickers on each list's newest page that has any.
-- uses: page_rows
SELECT list_id, ticker, min(position) AS position, page_id, fetched_at
FROM (
  SELECT * FROM page_rows
  QUALIFY rank() OVER (PARTITION BY list_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
GROUP BY ALL
