-- Today's bars, and how each differs from that of 2024-07-01.
-- uses: current_bars, current_bars(price_bars = bars_before_july) AS old_bars
SELECT ticker, date, n.open, n.high, n.low, n.close, n.adj_close, n.volume, n.fetch_id,
       CASE WHEN o.fetch_id IS NULL THEN 'inserted'
            WHEN (o.open, o.high, o.low, o.close, o.adj_close, o.volume) IS DISTINCT FROM
                 (n.open, n.high, n.low, n.close, n.adj_close, n.volume) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM current_bars n LEFT JOIN old_bars o USING (ticker, date)
