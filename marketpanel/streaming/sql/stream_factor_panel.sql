-- The closes, returns and factors of the factor panel.
-- uses: factor_panel
SELECT * EXCLUDE (open, high, low, adj_close, volume, year) FROM factor_panel
