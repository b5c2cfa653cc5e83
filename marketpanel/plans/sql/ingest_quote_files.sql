-- The last valid line per ticker and date of the vendor files.
-- uses: quote_lines
SELECT ticker, date, open, high, low, close, adj_close, volume, file_id
FROM quote_lines
WHERE is_valid
QUALIFY row_number() OVER (
  PARTITION BY ticker, date ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
