-- Geometric mean returns of the unfilled adjusted close.
-- uses: current_bars
WITH ratios AS (
  SELECT ticker, date, adj_close,
         adj_close / nullif(lag(adj_close, 1) OVER history, 0) AS ratio_1,
         adj_close / nullif(lag(adj_close, 21) OVER history, 0) AS ratio_21,
         adj_close / nullif(lag(adj_close, 63) OVER history, 0) AS ratio_63,
         adj_close / nullif(lag(adj_close, 126) OVER history, 0) AS ratio_126,
         adj_close / nullif(lag(adj_close, 252) OVER history, 0) AS ratio_252
  FROM current_bars
  WINDOW history AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, adj_close,
       ratio_1 - 1 AS return_1,
       CASE WHEN ratio_21 >= 0 THEN pow(ratio_21, 1e0 / 21) - 1 END AS return_21,
       CASE WHEN ratio_63 >= 0 THEN pow(ratio_63, 1e0 / 63) - 1 END AS return_63,
       CASE WHEN ratio_126 >= 0 THEN pow(ratio_126, 1e0 / 126) - 1 END AS return_126,
       CASE WHEN ratio_252 >= 0 THEN pow(ratio_252, 1e0 / 252) - 1 END AS return_252
FROM ratios
