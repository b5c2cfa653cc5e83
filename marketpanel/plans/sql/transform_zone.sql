-- The factor panel of the bars in the wide sheets.
-- uses: factor_panel(current_bars = build_prices) AS sheet_panel
SELECT * FROM sheet_panel
