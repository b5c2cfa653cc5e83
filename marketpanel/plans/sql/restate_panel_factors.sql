-- The panel rows whose factors differ from those of 2024-07-01.
-- uses: current_bars, daily_factors, daily_factors(factor_lines = lines_before_july) AS old_factors
SELECT ticker, date, CASE WHEN o.mkt_rf IS NULL THEN 'filled' ELSE 'revised' END AS change,
       n.mkt_rf, n.smb, n.hml, n.rmw, n.cma, o.mkt_rf AS old_mkt_rf
FROM current_bars JOIN daily_factors n USING (date) LEFT JOIN old_factors o USING (date)
WHERE (o.mkt_rf, o.smb, o.hml, o.rmw, o.cma) IS DISTINCT FROM (n.mkt_rf, n.smb, n.hml, n.rmw, n.cma)
