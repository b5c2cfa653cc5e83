-- The factor panel with the factors divided by 100 again.
-- uses: factor_panel
SELECT * REPLACE (
  mkt_rf / 100 AS mkt_rf, smb / 100 AS smb, hml / 100 AS hml, rmw / 100 AS rmw, cma / 100 AS cma)
FROM factor_panel
