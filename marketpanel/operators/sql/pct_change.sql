-- The cumulative change of the close over the six horizons.
-- uses: close_ratios
SELECT ticker, date,
       ratio_1 - 1 AS change_1,
       ratio_5 - 1 AS change_5,
       ratio_10 - 1 AS change_10,
       ratio_21 - 1 AS change_21,
       ratio_42 - 1 AS change_42,
       ratio_63 - 1 AS change_63
FROM close_ratios
