-- Every current bar with its geometric mean return over the six horizons.
-- uses: current_bars, close_ratios
SELECT ticker, date, open, high, low, close, adj_close, volume,
       ratio_1 - 1 AS return_1,
       CASE WHEN ratio_5 >= 0 THEN pow(ratio_5, 1e0 / 5) - 1 END AS return_5,
       CASE WHEN ratio_10 >= 0 THEN pow(ratio_10, 1e0 / 10) - 1 END AS return_10,
       CASE WHEN ratio_21 >= 0 THEN pow(ratio_21, 1e0 / 21) - 1 END AS return_21,
       CASE WHEN ratio_42 >= 0 THEN pow(ratio_42, 1e0 / 42) - 1 END AS return_42,
       CASE WHEN ratio_63 >= 0 THEN pow(ratio_63, 1e0 / 63) - 1 END AS return_63
FROM current_bars JOIN close_ratios USING (ticker, date)
