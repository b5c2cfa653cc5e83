-- The mean and median daily return per sector.
-- uses: page_rows, daily_returns
WITH sectors AS (
  SELECT ticker, sector FROM page_rows
  WHERE sector <> ''
  QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY fetched_at DESC, page_id DESC, position) = 1
)
SELECT coalesce(sectors.sector, 'unknown') AS sector, date, count(*) AS ticker_count,
       avg(return_1) AS mean_return, median(return_1) AS median_return
FROM daily_returns LEFT JOIN sectors USING (ticker)
WHERE return_1 IS NOT NULL
GROUP BY ALL
