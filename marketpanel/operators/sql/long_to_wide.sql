-- Each list's bars as arrays aligned with its sorted members.
-- uses: current_members, current_bars
WITH days AS (SELECT DISTINCT list_id, date FROM current_members JOIN current_bars USING (ticker))
SELECT list_id, date, list(ticker ORDER BY ticker) AS tickers,
       list(open ORDER BY ticker) AS open,
       list(high ORDER BY ticker) AS high,
       list(low ORDER BY ticker) AS low,
       list(close ORDER BY ticker) AS close,
       list(adj_close ORDER BY ticker) AS adj_close,
       list(volume ORDER BY ticker) AS volume
FROM days JOIN current_members USING (list_id) LEFT JOIN current_bars USING (ticker, date)
GROUP BY list_id, date
