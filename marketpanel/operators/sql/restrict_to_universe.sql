-- The current bars of today's index members.
-- uses: current_bars, current_members
SELECT * EXCLUDE (fetch_id, fetched_at)
FROM current_bars
WHERE ticker IN (SELECT ticker FROM current_members)
