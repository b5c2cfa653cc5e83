-- The panel rows of each list's members on the page in force that day.
-- uses: page_rows, factor_panel
WITH pages AS (
  SELECT list_id, page_id, fetched_at::DATE AS from_day,
         lead(fetched_at::DATE) OVER visits AS until_day
  FROM (SELECT DISTINCT list_id, page_id, fetched_at FROM page_rows)
  WINDOW visits AS (PARTITION BY list_id ORDER BY fetched_at, page_id)
)
SELECT list_id, ticker, date, page_id, close,
       return_1, return_5, return_10, return_21, return_42, return_63, mkt_rf, smb, hml, rmw, cma
FROM pages
JOIN (SELECT DISTINCT page_id, ticker FROM page_rows) USING (page_id)
JOIN factor_panel USING (ticker)
WHERE date >= from_day AND (until_day IS NULL OR date < until_day)
