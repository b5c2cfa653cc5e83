-- The factor panel of 2023.
-- uses: factor_panel
SELECT * EXCLUDE (year) FROM factor_panel WHERE year = 2023
