-- The panel rows with all eleven features, limited, and the next daily return.
-- uses: factor_panel
WITH days AS (
  SELECT *, lead(return_1) OVER history AS next_return, lead(date) OVER history AS target_date
  FROM factor_panel
  WINDOW history AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, least(greatest(COLUMNS('^return_|mkt_rf|smb|hml|rmw|cma'), -0.2e0), 0.2e0),
       CASE WHEN next_return IS NOT NULL
            THEN least(greatest(next_return, -0.2e0), 0.2e0) END AS target,
       target_date
FROM days
WHERE COLUMNS('^return_|mkt_rf|smb|hml|rmw|cma') IS NOT NULL
