-- One bar per ticker and month.
-- uses: current_bars
SELECT ticker, year(date)::INT AS year, month(date)::INT AS month,
       first(open ORDER BY date) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       last(close ORDER BY date) FILTER (close IS NOT NULL) AS close,
       last(adj_close ORDER BY date) FILTER (adj_close IS NOT NULL) AS adj_close,
       try_cast(sum(volume) AS BIGINT) AS volume,
       count(*) AS bar_count, min(date) AS first_date, max(date) AS last_date
FROM current_bars
GROUP BY ALL
