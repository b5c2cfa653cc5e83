-- The factor panel as it could have been built on 2024-03-01.
-- uses: factor_panel(price_bars = bars_before_march, factor_lines = lines_before_march) AS panel
-- uses: current_bars(price_bars = bars_before_march) AS bars
SELECT panel.* EXCLUDE (year), bars.fetched_at FROM panel JOIN bars USING (ticker, date)
