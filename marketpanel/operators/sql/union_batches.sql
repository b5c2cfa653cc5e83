-- The three price sources, stacked by column name.
-- uses: finite_deliveries, wide_to_long, ingest_quote_files
SELECT source, ticker, date, open, high, low, close, adj_close, volume,
       fetch_id, file_id, fetched_at
FROM (
  SELECT 'bars' AS source, * FROM finite_deliveries
  UNION ALL BY NAME SELECT 'wide' AS source, * FROM wide_to_long
  UNION ALL BY NAME SELECT 'files' AS source, * FROM ingest_quote_files
)
