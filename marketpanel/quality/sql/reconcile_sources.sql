-- Per ticker, how the closes of the two sources compare.
-- uses: current_bars, ingest_quote_files
WITH compared AS (
  SELECT ticker, date, bar.close AS downloaded, filed.close AS filed,
         abs(bar.close - filed.close) AS gap
  FROM (SELECT * FROM current_bars WHERE close IS NOT NULL) bar
  FULL JOIN (SELECT * FROM ingest_quote_files WHERE close IS NOT NULL) filed USING (ticker, date)
)
SELECT ticker, count(*) - count(filed) AS only_bars, count(*) - count(downloaded) AS only_files,
       count(*) FILTER (gap <= 0.005e0) AS agreeing, count(*) FILTER (gap > 0.005e0) AS differing,
       max(gap) AS largest_gap, min(date) FILTER (gap > 0.005e0) AS first_differing
FROM compared
GROUP BY ticker
