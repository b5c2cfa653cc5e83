-- The newest delivery of each ticker and date, even if it is empty.
-- uses: finite_deliveries
SELECT * FROM finite_deliveries
WHERE ticker IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, fetch_id DESC) = 1
