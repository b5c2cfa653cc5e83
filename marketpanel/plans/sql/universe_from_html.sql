-- The member tickers of every page.
-- uses: page_rows
SELECT page_id, list_id, position, ticker FROM page_rows
