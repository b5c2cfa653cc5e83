-- The wide frames as one row per download, date and ticker.
-- uses: watch_list_bars
SELECT * EXCLUDE (sheet_time) FROM watch_list_bars
