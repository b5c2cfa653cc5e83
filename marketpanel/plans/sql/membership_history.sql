-- The runs of consecutive pages of a list that name a ticker.
-- uses: page_rows
WITH pages AS (
  SELECT *, row_number() OVER visits AS page_no, lead(fetched_at) OVER visits AS next_at
  FROM (SELECT DISTINCT list_id, page_id, fetched_at FROM page_rows)
  WINDOW visits AS (PARTITION BY list_id ORDER BY fetched_at, page_id)
), listed AS (
  SELECT *, page_no - row_number() OVER (PARTITION BY list_id, ticker ORDER BY page_no) AS run
  FROM pages JOIN (SELECT DISTINCT page_id, ticker FROM page_rows) USING (page_id)
)
SELECT list_id, ticker,
       (row_number() OVER (PARTITION BY list_id, ticker ORDER BY run))::INT AS spell,
       min(fetched_at) AS joined_at, last(next_at ORDER BY page_no) AS left_at,
       count(*) AS page_count, min(page_no) = 1 AS founding
FROM listed
GROUP BY list_id, ticker, run
