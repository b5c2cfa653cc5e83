-- The calendar months of the delivered bars, with their sizes.
SELECT year(date)::INT AS year, month(date)::INT AS month, count(*) AS row_count,
       count(DISTINCT ticker) AS ticker_count, count(DISTINCT date) AS date_count,
       min(date) AS first_date, max(date) AS last_date, max(fetched_at) AS last_fetched_at
FROM price_bars
WHERE date IS NOT NULL
GROUP BY ALL
