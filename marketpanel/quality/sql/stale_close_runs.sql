-- The runs of at least five bars with the same filled close.
-- uses: forward_fill_close
WITH runs AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
          - row_number() OVER (PARTITION BY ticker, filled_close ORDER BY date) AS run
  FROM forward_fill_close
  WHERE filled_close IS NOT NULL
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, filled_close AS close,
       count(*) AS bar_count, count(*) - count(runs.close) AS filled_count
FROM runs
GROUP BY ticker, filled_close, run
HAVING count(*) >= 5
