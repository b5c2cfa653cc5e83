-- The geometric mean returns over the six horizons.
-- uses: daily_returns
SELECT ticker, date, return_1, return_5, return_10, return_21, return_42, return_63
FROM daily_returns
