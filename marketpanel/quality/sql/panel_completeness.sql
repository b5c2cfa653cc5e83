-- Per month, the panel rows that lack closes, returns or factors.
-- uses: factor_panel
SELECT year, month(date)::INT AS month, count(*) AS row_count,
       count(*) - count(close) AS no_close,
       count(*) - count(return_1) AS no_return_1,
       count(*) - count(return_63) AS no_return_63,
       count(*) - count(mkt_rf) AS no_factors,
       count(DISTINCT date) FILTER (mkt_rf IS NULL) AS dates_without_factors,
       count(close + return_1 + return_5 + return_10 + return_21 + return_42 + return_63
             + mkt_rf + smb + hml + rmw + cma) AS complete_rows
FROM factor_panel
GROUP BY ALL
