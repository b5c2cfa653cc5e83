-- Each daily return beside the factors of the same date.
-- uses: factor_panel
SELECT ticker, date, return_1, mkt_rf, smb, hml, rmw, cma FROM factor_panel
