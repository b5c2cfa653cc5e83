-- The deliveries known on 2024-07-01.
SELECT * FROM price_bars WHERE fetched_at < TIMESTAMP '2024-07-01'
