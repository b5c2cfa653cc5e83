-- The sessions that lie between consecutive bars of a ticker.
-- uses: current_bars
WITH steps AS (
  SELECT ticker, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS previous
  FROM current_bars
), sessions AS (SELECT DISTINCT date AS session FROM current_bars WHERE isodow(date) <= 5)
SELECT ticker, min(session) AS gap_start, max(session) AS gap_end, count(*) AS session_count
FROM steps JOIN sessions ON session > previous AND session < date
GROUP BY ticker, date
