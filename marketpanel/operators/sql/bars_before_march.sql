-- The deliveries known on 2024-03-01.
SELECT * FROM price_bars WHERE fetched_at < TIMESTAMP '2024-03-01'
