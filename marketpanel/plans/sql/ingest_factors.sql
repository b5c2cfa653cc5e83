-- The daily factors with their calendar partition.
-- uses: daily_factors
SELECT *, year(date)::INT AS year, month(date)::INT AS month FROM daily_factors
