-- Every version of every bar, with the time during which it held.
-- uses: finite_deliveries
WITH openings AS (
  SELECT * FROM (SELECT DISTINCT * FROM finite_deliveries)
  WHERE ticker IS NOT NULL AND date IS NOT NULL
  WINDOW deliveries AS (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id)
  QUALIFY row_number() OVER deliveries = 1
       OR open IS DISTINCT FROM lag(open) OVER deliveries
       OR high IS DISTINCT FROM lag(high) OVER deliveries
       OR low IS DISTINCT FROM lag(low) OVER deliveries
       OR close IS DISTINCT FROM lag(close) OVER deliveries
       OR adj_close IS DISTINCT FROM lag(adj_close) OVER deliveries
       OR volume IS DISTINCT FROM lag(volume) OVER deliveries
)
SELECT ticker, date, (row_number() OVER versions)::INT AS version,
       open, high, low, close, adj_close, volume, fetch_id,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM openings
WINDOW versions AS (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id)
