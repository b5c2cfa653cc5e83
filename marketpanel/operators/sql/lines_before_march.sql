-- The factor lines known on 2024-03-01.
SELECT * FROM factor_lines WHERE released_at < TIMESTAMP '2024-03-01'
