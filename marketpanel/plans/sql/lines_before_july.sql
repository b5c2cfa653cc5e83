-- The factor lines known on 2024-07-01.
SELECT * FROM factor_lines WHERE released_at < TIMESTAMP '2024-07-01'
