-- The bars of the newest wide row of each day.
-- uses: watch_list_bars
SELECT DISTINCT * FROM watch_list_bars
SEMI JOIN (
  SELECT fetch_id, date AS sheet_time FROM prices_wide
  QUALIFY row_number() OVER (
    PARTITION BY date::DATE ORDER BY fetched_at DESC, fetch_id DESC, date DESC) = 1
) USING (fetch_id, sheet_time)
