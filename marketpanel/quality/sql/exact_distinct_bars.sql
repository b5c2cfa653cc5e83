-- The exact counts that the distinct estimates aim at.
SELECT coalesce(year(date), 0)::INT AS year, coalesce(month(date), 0)::INT AS month,
       count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
       count(DISTINCT (ticker, date)) AS bar_count
FROM price_bars
WHERE ticker IS NOT NULL AND date IS NOT NULL
GROUP BY ROLLUP (year(date), month(date))
