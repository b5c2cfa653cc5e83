-- Each index member's bars, status and suggested spelling.
-- uses: current_members, current_bars
WITH covered AS (
  SELECT list_id, ticker, count(date) AS bar_count, min(date) AS first_date, max(date) AS last_date,
         translate(ticker, 'abcdefghijklmnopqrstuvwxyz. ' || chr(160),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ-') AS respelled
  FROM current_members LEFT JOIN current_bars USING (ticker)
  GROUP BY list_id, ticker
)
SELECT * EXCLUDE (respelled),
       CASE WHEN bar_count = 0 THEN 'missing'
            WHEN DATE '2024-08-09' - last_date > 7 THEN 'stale' ELSE 'ok' END AS status,
       CASE WHEN bar_count = 0 AND respelled IN (SELECT ticker FROM current_bars)
            THEN respelled END AS suggestion
FROM covered
