-- The current bars from 2010 until 2024-08-09.
-- uses: current_bars
SELECT * EXCLUDE (fetch_id, fetched_at)
FROM current_bars
WHERE date >= DATE '2010-01-01' AND date < DATE '2024-08-09'
