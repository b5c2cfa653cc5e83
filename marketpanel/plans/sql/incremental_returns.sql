-- The returns that differ from those of 2024-07-01.
-- uses: daily_returns, daily_returns(price_bars = bars_before_july) AS old_returns
SELECT ticker, date,
       CASE WHEN o.ticker IS NULL THEN 'inserted' WHEN n.ticker IS NULL THEN 'deleted'
            ELSE 'updated' END AS change,
       n.return_1, n.return_5, n.return_10, n.return_21, n.return_42, n.return_63
FROM daily_returns n FULL JOIN old_returns o USING (ticker, date)
WHERE o.ticker IS NULL OR n.ticker IS NULL
   OR (o.return_1 IS NULL) <> (n.return_1 IS NULL) OR abs(o.return_1 - n.return_1) > 1e-12
   OR (o.return_5 IS NULL) <> (n.return_5 IS NULL) OR abs(o.return_5 - n.return_5) > 1e-12
   OR (o.return_10 IS NULL) <> (n.return_10 IS NULL) OR abs(o.return_10 - n.return_10) > 1e-12
   OR (o.return_21 IS NULL) <> (n.return_21 IS NULL) OR abs(o.return_21 - n.return_21) > 1e-12
   OR (o.return_42 IS NULL) <> (n.return_42 IS NULL) OR abs(o.return_42 - n.return_42) > 1e-12
   OR (o.return_63 IS NULL) <> (n.return_63 IS NULL) OR abs(o.return_63 - n.return_63) > 1e-12
